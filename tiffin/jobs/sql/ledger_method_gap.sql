select
    courier_id, settlement_year, settlement_month,
    a.orders_count as line_count,
    b.orders_count as order_count,
    a.courier_reward_sum as reward_per_line,
    b.courier_reward_sum as reward_per_order,
    (a.courier_tips_sum - b.courier_tips_sum)::decimal(14, 2) as tips_gap,
    (a.rate_avg - b.rate_avg)::decimal(4, 2) as rate_gap,
    (a.courier_reward_sum - b.courier_reward_sum)::decimal(14, 2) as reward_gap
from dm_courier_ledger a
join dm_courier_ledger_per_order b using (courier_id, settlement_year, settlement_month)
