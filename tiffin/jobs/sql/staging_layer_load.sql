with status (table_name, row_count, cursor_ts, cursor_id) as (
    select 'stg_users', (select count(*) from user_records),
        (select greatest(max(update_ts), timestamp '2022-01-01') from user_docs), null
    union all
    select 'stg_restaurants', (select count(*) from restaurant_records),
        (select greatest(max(update_ts), timestamp '2022-01-01') from restaurant_docs), null
    union all
    select 'stg_orders', (select count(*) from order_records),
        (select greatest(max(update_ts), timestamp '2022-01-01') from order_docs), null
    union all
    select 'stg_couriers', (select count(*) from courier_records),
        (select max(fetched_ts) from courier_pages), null
    union all
    select 'stg_deliveries', (select count(*) from delivery_records),
        (select max(fetched_ts) from delivery_feed), null
    union all
    select 'stg_ranks_snapshot', (select count(*) from stg_ranks_snapshot), null, null
    union all
    select 'stg_bonus_users', (select count(*) from stg_bonus_users), null, null
    union all
    select 'stg_bonus_events', (select count(*) from stg_bonus_events),
        null, (select greatest(max(id), -1) from bonus_outbox)
)
select * from status
