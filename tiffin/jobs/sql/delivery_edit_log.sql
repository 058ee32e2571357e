select
    record_no, delivery_id, fetched_ts,
    lag(courier_id) over polls as old_courier_id,
    courier_id as new_courier_id,
    lag(rate) over polls as old_rate,
    rate as new_rate,
    lag(tip_sum) over polls as old_tip_sum,
    tip_sum as new_tip_sum
from delivery_feed
where delivery_id is not null
window polls as (partition by delivery_id order by fetched_ts, record_no)
qualify row_number() over polls > 1 and (
    old_courier_id is distinct from courier_id
    or old_rate is distinct from rate
    or old_tip_sum is distinct from tip_sum)
