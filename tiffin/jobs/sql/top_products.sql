with revenues as (
    select
        restaurant_id,
        date_trunc('month', order_ts)::date as order_month,
        product_id, product_name,
        sum(count)::bigint as units,
        sum(total_sum)::decimal(29, 5) as revenue
    from sales_wide
    where order_status = 'CLOSED'
    group by all
)
select
    restaurant_id, order_month,
    row_number() over (
        partition by restaurant_id, order_month order by revenue desc, product_id)::int
        as place,
    product_id, product_name, units, revenue
from revenues
qualify place <= 5
