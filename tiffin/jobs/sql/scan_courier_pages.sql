with answers as (
    select * from counted_pages
    where records is not null
    qualify row_number() over (partition by poll_id, page_offset order by page_id desc) = 1
),
listed as (
    select *, unnest(records) as record, generate_subscripts(records, 1)::int as position
    from answers
)
select
    poll_id, page_offset, position,
    record ->> '_id' as courier_id,
    record ->> 'name' as courier_name
from listed
