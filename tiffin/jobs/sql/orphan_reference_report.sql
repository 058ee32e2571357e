with orphans (relation, missing_key) as (
    select 'delivery_courier', courier_id
    from delivery_records anti join dm_couriers using (courier_id)
    union all
    select 'delivery_order', order_id
    from delivery_records anti join order_records on order_id = order_key
    union all
    select 'order_user', user_id
    from order_records anti join dm_users using (user_id)
    union all
    select 'order_restaurant', restaurant_id
    from order_records anti join dm_restaurants using (restaurant_id)
    union all
    select 'line_product', product_id
    from order_lines anti join dm_products using (product_id)
    union all
    select 'account_user', order_user_id
    from stg_bonus_users anti join dm_users on order_user_id = user_id
)
select *, count(*) as child_rows from orphans where missing_key is not null group by all
