-- The fields of each user's newest well-formed document.
with newest as (
    select object_id, update_ts, document
    from user_docs
    where update_ts > timestamp '2022-01-01' and json_valid(document) and ltrim(document) ^@ '{'
    qualify row_number() over (partition by object_id order by update_ts desc, document desc) = 1
)
select
    object_id as user_id,
    document ->> 'name' as user_name,
    document ->> 'login' as user_login,
    document ->> 'device_id' as device_id
from newest
