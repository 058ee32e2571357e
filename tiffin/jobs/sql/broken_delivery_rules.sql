-- For each delivery's newest record, the names of the rules it breaks.
select
    delivery_id, record_no,
    concat_ws(',',
        case when address is null then 'address_missing' end,
        case when courier_name is null then 'courier_unknown' end,
        case when rate is null then 'rate_missing' end,
        case when rate < 1 or rate > 5 then 'rate_range' end,
        case when instant is null then 'time_unreadable' end,
        case when tip_sum is null then 'tip_missing' end,
        case when tip_sum < 0 then 'tip_negative' end) as failed_rules
from delivery_records
left join dm_couriers using (courier_id)
