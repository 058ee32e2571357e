with valued as (
    select
        *,
        coalesce(list_sum([
            try_cast(regexp_extract(item ->> 'quantity', '^[-+]?\d+$') as int)
                * try_cast(item ->> 'price' as decimal(19, 5))::decimal(38, 5)
            for item in items
        ]), 0)::decimal(37, 5) as order_value
    from order_versions
)
select
    order_key, update_ts,
    lag(order_status) over history as old_order_status,
    order_status as new_order_status,
    lag(order_ts) over history as old_order_ts,
    order_ts as new_order_ts,
    lag(order_value) over history as old_order_value,
    order_value as new_order_value
from valued
window history as (partition by order_key order by update_ts)
qualify row_number() over history > 1 and (
    old_order_status is distinct from order_status
    or old_order_ts is distinct from order_ts
    or old_order_value != order_value)
