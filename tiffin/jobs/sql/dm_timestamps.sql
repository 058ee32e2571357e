with instants as (
    select order_ts as ts from order_records where order_status in ('CLOSED', 'CANCELLED')
    union
    select instant from delivery_records
)
select
    ts,
    year(ts)::smallint as year,
    month(ts)::smallint as month,
    day(ts)::smallint as day,
    cast(ts as date) as date,
    strftime(ts, '%H:%M:%S.%f') as time
from instants
where ts is not null
