-- The fields of each order's newest well-formed document.
select * from order_versions
qualify update_ts = max(update_ts) over (partition by order_key)
