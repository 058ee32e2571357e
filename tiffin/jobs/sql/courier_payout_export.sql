select
    row_number() over (order by settlement_year, settlement_month, courier_id) as line_no,
    settlement_year, settlement_month, courier_id, courier_name,
    courier_order_sum, courier_tips_sum, courier_reward_sum
from dm_courier_ledger
