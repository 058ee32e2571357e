select
    product_id,
    menu.restaurant_id,
    product_price as menu_price,
    count(*) as line_count,
    count(*) filter (price != product_price) as differing_lines,
    min(price) as min_price,
    max(price) as max_price,
    try_cast(sum(quantity * (price::decimal(38, 5) - product_price)) as decimal(29, 5)) as gap_sum
from order_lines
join dm_products menu using (product_id)
where order_status = 'CLOSED'
    and quantity is not null and price is not null and product_price is not null
group by all
having differing_lines > 0
