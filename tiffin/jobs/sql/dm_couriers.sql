select * from courier_records where courier_name is not null
