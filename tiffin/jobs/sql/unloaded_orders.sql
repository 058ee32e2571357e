select
    order_key, order_status,
    (restaurant_id in (select restaurant_id from dm_restaurants)) is not true as no_restaurant,
    (user_id in (select user_id from dm_users)) is not true as no_user,
    (order_ts in (select ts from dm_timestamps)) is not true as no_timestamp,
    order_key not in (select order_key from order_deliveries) as no_delivery
from order_records
anti join dm_orders using (order_key)
