with days as (
    select
        account_id,
        event_ts::date as event_date,
        coalesce(sum(bonus_grant), 0)::decimal(29, 5) as granted,
        coalesce(sum(bonus_payment), 0)::decimal(29, 5) as spent
    from bonus_payment_lines
    where is_current and account_id is not null
    group by all
)
select
    *,
    sum(granted - spent) over (partition by account_id order by event_date)::decimal(29, 5)
        as balance
from days
