with seen as (
    select *, count(*) over (partition by delivery_id) as times_read
    from timed_feed
    where instant >= fetched_ts - interval 7 days
    qualify row_number() over (
        partition by delivery_id order by fetched_ts desc, record_no desc) = 1
)
select
    delivery_id, seen.courier_id, seen.rate, seen.tip_sum,
    seen.fetched_ts as update_ts,
    times_read,
    seen.courier_id is distinct from newest.courier_id
        or seen.rate is distinct from newest.rate
        or seen.tip_sum is distinct from newest.tip_sum as missed_edit
from seen
join delivery_records newest using (delivery_id)
