with months as (
    select
        courier_id,
        year(order_ts) as settlement_year,
        month(order_ts) as settlement_month,
        count(*) as lines,
        sum(rate)::bigint as stars,
        sum(total_sum) as total
    from fct_product_sales
    join dm_orders using (order_key)
    join dm_deliveries using (delivery_id)
    group by all
)
select
    courier_id, settlement_year, settlement_month, rate_avg,
    above.low::decimal(4, 2) as next_rating,
    ceil((10 * (above.low * lines - stars))::bigint / (50 - 10 * above.low)::bigint)::bigint
        as top_ratings_needed,
    round(greatest(above.share * total, above.minimum)
        - greatest(own.share * total, own.minimum), 2)
        ::decimal(14, 2) as commission_gain
from dm_courier_ledger
join months using (courier_id, settlement_year, settlement_month)
join payout_tiers own on stars >= own.low * lines and stars < own.high * lines
join payout_tiers above on above.low = own.high
