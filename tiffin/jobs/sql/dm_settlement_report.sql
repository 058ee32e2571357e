with days as (
    select
        restaurant_id,
        order_ts::date as settlement_date,
        count(distinct order_key) as orders_count,
        sum(total_sum) as total,
        sum(bonus_payment) as paid,
        sum(bonus_grant) as granted
    from fct_product_sales
    join dm_orders using (order_key)
    where order_status = 'CLOSED'
    group by all
),
in_cents as (
    select
        restaurant_id, restaurant_name, settlement_date, orders_count,
        try_cast(round(total, 2) as decimal(14, 2)) as orders_total_sum,
        try_cast(round(paid, 2) as decimal(14, 2)) as orders_bonus_payment_sum,
        try_cast(round(granted, 2) as decimal(14, 2)) as orders_bonus_granted_sum,
        try_cast(round(0.25 * total, 2) as decimal(14, 2)) as order_processing_fee,
        try_cast(round(0.75 * total - paid, 2) as decimal(14, 2)) as restaurant_reward_sum
    from days
    join dm_restaurants using (restaurant_id)
)
select * from in_cents where columns('_sum$|_fee$') is not null
