-- The damaged documents that a first load meets, repeats included.
with versions as (
    select 'stg_users' as table_name, * from user_docs
    union all select 'stg_restaurants', * from restaurant_docs
    union all select 'stg_orders', * from order_docs
)
select * from versions
where update_ts > timestamp '2022-01-01' and not (json_valid(document) and ltrim(document) ^@ '{')
