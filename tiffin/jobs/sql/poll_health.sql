select
    source_table, poll_id, fetched_ts,
    count(*) filter (counts) as pages,
    sum(if(counts, attempts - usable, 0))::bigint as failed_answers,
    count(*) filter (counts and usable = 0) as lost_pages,
    end_offset is not null and lost_pages = 0 as is_complete
from page_offsets
group by source_table, poll_id, fetched_ts, end_offset
