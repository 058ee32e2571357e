with texts (source_table, payload) as (
    select 'order_docs', document from order_docs
    union all select 'user_docs', document from user_docs
    union all select 'restaurant_docs', document from restaurant_docs
    union all select 'bonus_outbox', event_value from bonus_outbox
),
parsed as (
    select source_table, if(json_valid(payload) and ltrim(payload) ^@ '{', payload, null) as whole
    from texts
),
fields as (
    select source_table, whole, unnest(json_keys(whole)) as field_name from parsed
)
select
    source_table, field_name,
    case json_type(whole, '$."' || field_name || '"')
        when 'OBJECT' then 'object'
        when 'ARRAY' then 'array'
        when 'VARCHAR' then 'string'
        when 'BOOLEAN' then 'boolean'
        when 'NULL' then 'null'
        else 'number'
    end as json_type,
    count(*) as row_count
from fields
group by all
union all
select source_table, '', 'malformed', count(*) from parsed where whole is null group by source_table
