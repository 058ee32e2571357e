with runs (run_no, cut) as (
    values (1, timestamp '2024-01-27 06:00'), (2, timestamp '2024-01-28'), (3, timestamp 'infinity')
),
staged_orders as (
    select * from runs
    join order_versions on update_ts < cut
    qualify update_ts = max(update_ts) over (partition by run_no, order_key)
),
seen (seen_in, order_update, delivery_update, ts) as (
    select run_no, update_ts, null, order_ts
    from staged_orders
    where order_status in ('CLOSED', 'CANCELLED')
    union all
    select run_no, null, fetched_ts, instant
    from runs
    join timed_feed on fetched_ts < cut
    where fetched_ts > timestamp '2022-01-01'
    qualify row_number() over (
        partition by run_no, delivery_id order by fetched_ts desc, record_no desc) = 1
)
select
    run_no,
    coalesce(max(order_update), timestamp '2022-01-01') as orders_cursor,
    coalesce(max(delivery_update), timestamp '2022-01-01') as deliveries_cursor,
    count(distinct ts) as row_count
from runs
left join seen on seen_in <= run_no
group by run_no
