select object_id, update_ts, max(update_ts) over () as next_cursor
from (
    select * from order_docs
    where update_ts > timestamp '2022-01-01'
    qualify rank() over (order by update_ts) <= 10000
)
