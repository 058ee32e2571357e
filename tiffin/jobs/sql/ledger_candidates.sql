-- Both ledgers before their final check. A unit is a fact line in one and an order in the other.
with lines as (
    select
        courier_id,
        year(order_ts)::smallint as settlement_year,
        month(order_ts)::smallint as settlement_month,
        order_key, rate, tip_sum, total_sum
    from fct_product_sales
    join dm_orders using (order_key)
    join dm_deliveries using (delivery_id)
),
units as (
    select 'line' as unit, * from lines
    union all
    select 'order', * exclude (total_sum), sum(total_sum) from lines group by all
),
rated as (
    select *, sum(rate) over same_month as stars, count(*) over same_month as orders_count
    from units
    window same_month as (partition by unit, courier_id, settlement_year, settlement_month)
),
months as (
    select
        unit, courier_id, settlement_year, settlement_month, stars, orders_count,
        sum(total_sum) as total,
        sum(tip_sum) as tips,
        if(unit = 'line',
           greatest(sum(share * total_sum), min(minimum)),
           sum(greatest(share * total_sum, minimum))) as commission
    from rated
    join payout_tiers on stars >= low * orders_count and stars < high * orders_count
    group by unit, courier_id, settlement_year, settlement_month, stars, orders_count
)
select
    courier_id, courier_name, settlement_year, settlement_month, orders_count,
    try_cast(round(total, 2) as decimal(14, 2)) as orders_total_sum,
    (((200 * stars + orders_count) // (2 * orders_count))::int * 0.01)::decimal(4, 2) as rate_avg,
    try_cast(round(0.25 * total, 2) as decimal(14, 2)) as order_processing_fee,
    try_cast(round(commission, 2) as decimal(14, 2)) as courier_order_sum,
    try_cast(tips as decimal(14, 2)) as courier_tips_sum,
    try_cast(round(commission + 0.95 * tips, 2) as decimal(14, 2)) as courier_reward_sum,
    unit,
    {
        'bad_year': settlement_year not between 2022 and 2499,
        'negative_amount': round(total, 2) < 0,
        'too_large': orders_total_sum is null or courier_tips_sum is null
            or courier_reward_sum is null
    } as flags
from months
join dm_couriers using (courier_id)
