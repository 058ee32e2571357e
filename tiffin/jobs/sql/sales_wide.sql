select
    order_key, product_id, product_name, order_status, order_ts, restaurant_id, restaurant_name,
    user_login, courier_name, delivery_ts, rate, count, total_sum, bonus_payment
from fct_product_sales
join (select product_id, product_name from dm_products) using (product_id)
join dm_orders using (order_key)
join dm_restaurants using (restaurant_id)
join dm_users using (user_id)
join dm_deliveries using (delivery_id)
join dm_couriers using (courier_id)
