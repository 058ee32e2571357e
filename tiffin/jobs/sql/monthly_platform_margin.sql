with restaurants as (
    select
        date_trunc('month', settlement_date)::date as report_month,
        sum(order_processing_fee) as fees,
        sum(restaurant_reward_sum) as rewards
    from dm_settlement_report
    group by all
),
couriers as (
    select
        make_date(settlement_year, settlement_month, 1) as report_month,
        sum(courier_tips_sum) as tips,
        sum(courier_reward_sum) as payouts
    from dm_courier_ledger
    group by all
)
select
    report_month,
    coalesce(fees, 0)::decimal(24, 2) as processing_fees,
    coalesce(rewards, 0)::decimal(24, 2) as restaurant_payouts,
    coalesce(tips, 0)::decimal(24, 2) as tips_collected,
    coalesce(payouts, 0)::decimal(24, 2) as courier_payouts,
    (processing_fees + tips_collected - courier_payouts)::decimal(24, 2) as margin
from restaurants
full join couriers using (report_month)
