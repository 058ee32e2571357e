with months as (
    select
        restaurant_id, restaurant_name,
        date_trunc('month', settlement_date)::date as statement_month,
        count(*) as settled_days,
        count(*) filter (restaurant_reward_sum < 0) as negative_days,
        sum(orders_count)::bigint as orders_count,
        sum(orders_total_sum)::decimal(24, 2) as orders_total_sum,
        sum(order_processing_fee)::decimal(24, 2) as order_processing_fee,
        sum(restaurant_reward_sum)::decimal(24, 2) as restaurant_reward_sum
    from dm_settlement_report
    group by all
)
select
    *,
    sum(restaurant_reward_sum) over (partition by restaurant_id order by statement_month)
        ::decimal(24, 2) as reward_to_date
from months
