select
    restaurant_id, restaurant_name,
    date_trunc('month', order_ts)::date as order_month,
    count(*) filter (order_status = 'CANCELLED') as status_orders,
    count(distinct user_id) filter (order_status = 'CANCELLED') as status_users,
    count(*) as all_orders
from dm_orders
join dm_restaurants using (restaurant_id)
group by all
having status_orders > 0
