-- The elements of all versions of the menus.
with elements as (
    select *, unnest(menu) as listing, generate_subscripts(menu, 1) as position
    from restaurant_versions
)
select
    restaurant_id, update_ts, position,
    coalesce(listing ->> '$._id."$oid"', listing ->> '_id') as product_id,
    listing ->> 'name' as product_name,
    try_cast(listing ->> 'price' as decimal(14, 2)) as product_price
from elements
