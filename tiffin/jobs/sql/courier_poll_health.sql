select * exclude (source_table) from poll_health where source_table = 'courier_pages'
