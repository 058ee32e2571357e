with recursive links as (
    select a.user_id, b.user_id as other
    from user_records a join user_records b using (user_login) where user_login != ''
    union
    select a.user_id, b.user_id
    from user_records a join user_records b using (device_id) where device_id != ''
),
reached (user_id, least_known) as (
    select user_id, user_id from user_records
    union
    select other, least_known from reached join links using (user_id) where least_known < other
)
select user_id, min(least_known) as group_id, count(*) over (partition by group_id) as group_size
from reached
group by user_id
