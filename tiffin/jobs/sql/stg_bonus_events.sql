select id, event_ts, event_type, event_value from bonus_outbox where id > -1
