select order_key, order_status, restaurant_id, order_ts, user_id, delivery_id
from order_records
join order_deliveries using (order_key)
where restaurant_id in (select restaurant_id from dm_restaurants)
    and user_id in (select user_id from dm_users)
    and order_ts in (select ts from dm_timestamps)
