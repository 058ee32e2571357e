with recursive numbered as (
    select
        object_id, update_ts,
        row_number() over (order by update_ts) as row_no,
        count(*) over (order by update_ts) as last_tie,
        count(*) over () as backlog
    from order_docs
    where update_ts > timestamp '2022-01-01'
),
batches (batch_no, cursor_before, cursor_after, taken) as (
    select 0, null::timestamp, timestamp '2022-01-01', 0::bigint
    union all
    select batch_no + 1, cursor_after, update_ts, last_tie
    from batches
    join numbered on row_no = least(taken + 10000, backlog) and taken < backlog
)
select
    batch_no, cursor_before, cursor_after,
    count(*) as row_count,
    count(distinct object_id) as order_count
from batches
join numbered on update_ts > cursor_before and update_ts <= cursor_after
group by all
