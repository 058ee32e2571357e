-- The fields of a restaurant's winning document at each time.
with winners as (
    select object_id, update_ts, document
    from restaurant_docs
    where update_ts > timestamp '2022-01-01' and json_valid(document) and ltrim(document) ^@ '{'
    qualify row_number() over (partition by object_id, update_ts order by document desc) = 1
)
select
    object_id as restaurant_id,
    update_ts,
    document ->> 'name' as restaurant_name,
    json_extract(document, '$.menu[*]') as menu
from winners
