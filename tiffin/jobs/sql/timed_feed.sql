-- The delivery feed, with each record's time read as an instant.
select
    *,
    try_cast(regexp_extract(delivery_ts,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?$', 1)
        as timestamp) as instant
from delivery_feed
where delivery_id is not null
