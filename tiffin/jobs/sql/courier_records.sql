-- Each courier's newest record.
with listed as (
    select *, unnest(records) as record, generate_subscripts(records, 1) as position
    from counted_pages
)
select record ->> '_id' as courier_id, record ->> 'name' as courier_name
from listed
where courier_id is not null
qualify row_number() over (
    partition by courier_id order by fetched_ts desc, page_id desc, position desc) = 1
