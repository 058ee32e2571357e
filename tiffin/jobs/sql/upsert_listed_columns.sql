with sides as (
    select *, fetched_ts < timestamp '2024-02-01' as early
    from delivery_feed
    where delivery_id is not null
    qualify row_number() over (
        partition by delivery_id, early order by fetched_ts desc, record_no desc) = 1
)
select
    delivery_id,
    first(courier_id order by fetched_ts) as courier_id,
    first(address order by fetched_ts) as address,
    last(rate order by fetched_ts) as rate,
    last(tip_sum order by fetched_ts) as tip_sum,
    case when count(*) = 2 then 'updated' when bool_and(early) then 'kept' else 'inserted' end
        as action
from sides
group by delivery_id
