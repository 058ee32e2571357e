with bad (table_name) as (
    select table_name from malformed_documents
    union all
    select 'stg_ranks_snapshot' from bonus_ranks anti join stg_ranks_snapshot using (id)
    union all
    select 'dm_couriers' from courier_records where courier_name is null
    union all
    select 'dm_deliveries' from quarantined_deliveries where failed_rules not like '%courier%'
),
sizes (table_name, row_count) as (
    select 'stg_users', count(*) from user_records
    union all select 'stg_restaurants', count(*) from restaurant_records
    union all select 'stg_orders', count(*) from order_records
    union all select 'stg_ranks_snapshot', count(*) from stg_ranks_snapshot
    union all select 'stg_bonus_users', count(*) from stg_bonus_users
    union all select 'dm_couriers', count(*) from dm_couriers
    union all select 'dm_deliveries', count(*) from dm_deliveries
)
select
    table_name,
    count(bad.table_name) as bad_rows,
    bad_rows = 0 as committed,
    if(bad_rows = 0, row_count, 0) as stored_rows
from sizes
left join bad using (table_name)
group by table_name, row_count
