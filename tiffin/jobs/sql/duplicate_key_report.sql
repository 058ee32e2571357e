with keys (check_name, key_1, key_2) as (
    select 'deliveries_per_order', order_id, '' from delivery_records
    union all select 'listings_per_product', product_id, '' from listings
    union all select 'lines_per_product', order_key, product_id from order_lines
    union all select 'payments_per_line', order_key, product_id from bonus_payment_lines
)
select *, count(*) as row_count
from keys
where key_1 is not null and key_2 is not null
group by all
having row_count > 1
