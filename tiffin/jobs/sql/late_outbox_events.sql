with running as (
    select
        id, event_type, event_ts,
        max(event_ts) over (order by id rows between unbounded preceding and 1 preceding)
            as prior_max_ts
    from bonus_outbox
)
select *, (epoch_us(prior_max_ts) - epoch_us(event_ts)) // 1000000 as late_seconds
from running
where event_ts < prior_max_ts
