with staged as (
    select cut, object_id, update_ts, document
    from (values (timestamp '2024-03-01'), (timestamp 'infinity')) runs (cut)
    join order_docs on update_ts < cut
    where update_ts > timestamp '2022-01-01' and json_valid(document) and ltrim(document) ^@ '{'
    qualify row_number() over (
        partition by cut, object_id order by update_ts desc, document desc) = 1
)
select
    object_id as order_key,
    document ->> '$.promo.code' as promo_code,
    document ->> 'final_status' as order_status,
    min(update_ts) over (partition by object_id) as first_update_ts
from staged
where promo_code is not null
qualify cut = max(cut) over (partition by object_id)
