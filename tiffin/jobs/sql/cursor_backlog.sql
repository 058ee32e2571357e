with saved as (
    select workflow_key, if(json_valid(workflow_settings), workflow_settings, null) as settings
    from wf_settings
),
cursors as (
    select
        workflow_key,
        if(setting = 'last_loaded_ts',
           coalesce(try_cast(settings ->> setting as timestamp), timestamp '2022-01-01'),
           null) as cursor_ts,
        if(setting = 'last_loaded_ts',
           null,
           coalesce(try_cast(settings ->> setting as bigint), -1)) as cursor_id
    from (
        values
            ('stg_orders', 'last_loaded_ts'),
            ('stg_users', 'last_loaded_ts'),
            ('stg_restaurants', 'last_loaded_ts'),
            ('stg_bonus_events', 'outbox_id'),
            ('stg_ranks', 'last_loaded_id')
    ) workflows (workflow_key, setting)
    left join saved using (workflow_key)
),
positions (workflow, ts, id) as (
    select 'stg_orders', update_ts, null from order_docs
    union all select 'stg_users', update_ts, null from user_docs
    union all select 'stg_restaurants', update_ts, null from restaurant_docs
    union all select 'stg_bonus_events', null, id from bonus_outbox
    union all select 'stg_ranks', null, id from bonus_ranks
)
select
    workflow_key, cursor_ts, cursor_id,
    count(workflow) as pending_rows,
    coalesce(max(ts), cursor_ts) as next_ts,
    coalesce(max(id), cursor_id) as next_id
from cursors
left join positions on workflow = workflow_key and (ts > cursor_ts or id > cursor_id)
group by workflow_key, cursor_ts, cursor_id
