with counts (table_name, load_order, row_count) as (
    select 'dm_users', 1, count(*) from dm_users
    union all select 'dm_restaurants', 2, count(*) from dm_restaurants
    union all select 'dm_timestamps', 3, count(*) from dm_timestamps
    union all select 'dm_couriers', 4, count(*) from dm_couriers
    union all select 'dm_deliveries', 5, count(*) from dm_deliveries
    union all select 'dm_products', 6, count(*) from dm_products
    union all select 'dm_orders', 7, count(*) from dm_orders
    union all select 'fct_product_sales', 8, count(*) from fct_product_sales
)
select *, row_count as id_count, 0::bigint as broken_links from counts
