select * from broken_delivery_rules where failed_rules != ''
