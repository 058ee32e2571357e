select
    product_id, product_name, product_price,
    update_ts as active_from,
    timestamp '2099-12-31' as active_to,
    restaurant_id
from listings
where product_id is not null
qualify row_number() over (
    partition by product_id order by update_ts desc, restaurant_id desc, position desc) = 1
