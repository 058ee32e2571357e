select * from bonus_ranks
where name is not null and bonus_percent >= 0 and min_payment_threshold >= 0
