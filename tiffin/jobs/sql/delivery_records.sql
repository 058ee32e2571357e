-- Each delivery's newest record.
select * from timed_feed
qualify row_number() over (partition by delivery_id order by fetched_ts desc, record_no desc) = 1
