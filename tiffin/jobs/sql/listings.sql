-- The elements of the current menus.
select * from listing_versions semi join restaurant_records using (restaurant_id, update_ts)
