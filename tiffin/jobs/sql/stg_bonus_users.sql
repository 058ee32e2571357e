select id, order_user_id from bonus_users
