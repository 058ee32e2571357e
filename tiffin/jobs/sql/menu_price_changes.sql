with prices as (
    select * from listing_versions
    where product_id is not null
    qualify position = max(position) over (partition by restaurant_id, product_id, update_ts)
)
select
    restaurant_id, product_id, update_ts,
    lag(product_price) over history as old_price,
    product_price as new_price
from prices
window history as (partition by restaurant_id, product_id order by update_ts)
qualify row_number() over history > 1 and old_price is distinct from new_price
