-- The fields of an order's winning document at each time. A wrapped date loses its fraction.
with winners as (
    select object_id, update_ts, document
    from order_docs
    where update_ts > timestamp '2022-01-01' and json_valid(document) and ltrim(document) ^@ '{'
    qualify row_number() over (partition by object_id, update_ts order by document desc) = 1
)
select
    object_id as order_key,
    update_ts,
    document ->> 'final_status' as order_status,
    coalesce(regexp_replace(document ->> '$.date."$date"', '\.\d{1,6}', ''), document ->> 'date')
        as time_text,
    try_cast(regexp_extract(time_text,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?$', 1)
        as timestamp) as order_ts,
    coalesce(document ->> '$.restaurant.id."$oid"', document ->> '$.restaurant.id')
        as restaurant_id,
    coalesce(document ->> '$.user.id."$oid"', document ->> '$.user.id') as user_id,
    json_extract(document, '$.order_items[*]') as items
from winners
