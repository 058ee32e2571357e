with judged as (
    select
        date_trunc('month', order_ts)::date as order_month,
        line.total_sum,
        case
            when product_id is null then 'no_product_id'
            when position < max(position) over (partition by order_key, product_id)
                then 'repeated_line'
            when order_key not in (select order_key from dm_orders) then 'order_not_loaded'
            when product_id not in (select product_id from dm_products) then 'unknown_product'
            when is_current is null then 'no_payment'
            when fact.count is null then 'bad_amount'
            else 'settled'
        end as outcome
    from order_lines line
    left join (select order_key, product_id, is_current from bonus_payment_lines where is_current)
        using (order_key, product_id)
    left join fct_product_sales fact using (order_key, product_id)
    where order_status = 'CLOSED' and order_ts is not null
)
select
    order_month, outcome,
    count(*) as line_count,
    coalesce(sum(total_sum), 0)::decimal(29, 5) as total_sum
from judged
group by all
