with elements as (
    select *, unnest(items) as item, generate_subscripts(items, 1)::int as position
    from order_records
)
select
    order_key, position, order_status, order_ts, restaurant_id, user_id,
    coalesce(item ->> '$.id."$oid"', item ->> 'id') as product_id,
    try_cast(regexp_extract(item ->> 'quantity', '^[-+]?\d+$') as int) as quantity,
    try_cast(item ->> 'price' as decimal(19, 5)) as price,
    try_cast(quantity * price::decimal(38, 5) as decimal(19, 5)) as total_sum
from elements
