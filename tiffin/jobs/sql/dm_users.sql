select user_id, user_name, user_login from user_records
