with ordered as (
    select distinct order_key, product_id from order_lines where product_id is not null
),
paid as (
    select order_key, product_id from bonus_payment_lines where is_current
)
select
    *, if(order_key in (select order_key from paid), 'product_not_paid', 'order_not_paid') problem
from (from ordered except from paid)
union all
select
    *,
    if(order_key in (select order_key from ordered), 'product_not_ordered', 'order_without_lines')
from (from paid except from ordered)
