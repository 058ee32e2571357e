-- Every offset of both lists that a poll answered or should have, with its attempts.
with answers as (
    select
        *,
        if(json_valid(body) and ltrim(body) ^@ '[', json_array_length(body), null) as records
    from (
        select 'courier_pages' as source_table, * from courier_pages
        union all
        select 'delivery_pages', * from delivery_pages
    )
),
polls as (
    select
        source_table, poll_id,
        min(fetched_ts) as fetched_ts,
        min(page_offset) filter (records = 0) as end_offset,
        unnest(list_distinct(list(page_offset) || range(0, max(page_offset), 50))) as page_offset
    from answers
    group by source_table, poll_id
)
select
    source_table, poll_id, polls.fetched_ts, end_offset,
    page_offset::int as page_offset,
    coalesce(page_offset < end_offset, true) as counts,
    count(page_id) as attempts,
    count(records) as usable
from polls
left join answers using (source_table, poll_id, page_offset)
group by all
