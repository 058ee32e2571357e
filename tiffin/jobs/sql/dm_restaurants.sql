select restaurant_id, restaurant_name, update_ts as active_from, timestamp '2099-12-31' as active_to
from restaurant_records
