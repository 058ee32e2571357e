-- The fields of each restaurant's newest well-formed document.
select * from restaurant_versions
qualify update_ts = max(update_ts) over (partition by restaurant_id)
