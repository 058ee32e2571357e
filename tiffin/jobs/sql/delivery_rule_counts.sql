select
    rule_name,
    (select count(*) from broken_delivery_rules) as checked_rows,
    (select count(*) from broken_delivery_rules where contains(failed_rules, rule_name))
        as failed_rows
from unnest([
    'address_missing', 'courier_unknown', 'rate_missing', 'rate_range',
    'time_unreadable', 'tip_missing', 'tip_negative'
]) rules (rule_name)
