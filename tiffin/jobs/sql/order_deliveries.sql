-- For each order, the loaded delivery that was staged last among those naming it.
select order_id as order_key, delivery_id
from delivery_records
semi join dm_deliveries using (delivery_id)
where order_id is not null
qualify row_number() over (partition by order_id order by fetched_ts desc, delivery_id desc) = 1
