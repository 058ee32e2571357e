with last_lines as (
    select * from order_lines
    qualify position = max(position) over (partition by order_key, product_id)
)
select order_key, product_id, quantity as count, price, total_sum, bonus_payment, bonus_grant
from last_lines
join bonus_payment_lines using (order_key, product_id)
where is_current
    and order_key in (select order_key from dm_orders)
    and product_id in (select product_id from dm_products)
    and total_sum is not null and bonus_payment is not null and bonus_grant is not null
