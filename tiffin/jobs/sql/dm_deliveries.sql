select delivery_id, courier_id, address, instant as delivery_ts, rate, tip_sum
from delivery_records
semi join dm_couriers using (courier_id)
where address is not null and instant is not null and rate between 1 and 5 and tip_sum >= 0
