with counts (layer, table_name, row_count) as (
    select 'stg', table_name, row_count from staging_layer_load
    union all select 'dds', table_name, row_count from detail_layer_load
    union all select 'cdm', 'dm_settlement_report', count(*) from dm_settlement_report
    union all select 'cdm', 'dm_courier_ledger', count(*) from dm_courier_ledger
),
sums (table_name, total) as (
    select 'fct_product_sales', sum(total_sum)::decimal(29, 5) from fct_product_sales
    union all
    select 'dm_deliveries', sum(tip_sum)::decimal(29, 5) from dm_deliveries
    union all
    select 'dm_settlement_report', sum(restaurant_reward_sum)::decimal(29, 5)
    from dm_settlement_report
    union all
    select 'dm_courier_ledger', sum(courier_reward_sum)::decimal(29, 5) from dm_courier_ledger
)
select layer, table_name, row_count, total as control_sum
from counts
left join sums using (table_name)
