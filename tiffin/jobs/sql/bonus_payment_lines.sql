with transactions as (
    select id, event_ts, case when json_valid(event_value) then event_value end as payload
    from stg_bonus_events
    where event_type = 'bonus_transaction' and event_ts > timestamp '2022-01-01'
),
elements as (
    select
        *,
        json_extract(payload, '$.product_payments[*]') as items,
        unnest(items) as item,
        generate_subscripts(items, 1)::int as position
    from transactions
),
payments as (
    select
        id as event_id, position, event_ts,
        try_cast(regexp_extract(payload ->> 'user_id', '^[-+]?\d+$') as bigint) as account_id,
        payload ->> 'order_id' as order_key,
        item ->> 'product_id' as product_id,
        try_cast(item ->> 'bonus_payment' as decimal(19, 5)) as bonus_payment,
        try_cast(item ->> 'bonus_grant' as decimal(19, 5)) as bonus_grant
    from elements
)
select
    *,
    order_key is not null and product_id is not null and row_number() over (
        partition by order_key, product_id order by event_ts desc, event_id desc, position desc
    ) = 1 as is_current
from payments
