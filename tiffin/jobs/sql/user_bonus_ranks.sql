with accounts as (
    select id as account_id, order_user_id, coalesce(sum(total_sum), 0)::decimal(29, 5) as spent
    from bonus_users
    left join order_lines on user_id = order_user_id and order_status = 'CLOSED'
    group by all
)
select accounts.*, id as rank_id, name as rank_name, bonus_percent
from accounts
left join stg_ranks_snapshot on min_payment_threshold <= spent
qualify row_number() over (partition by account_id order by min_payment_threshold desc, id desc) = 1
