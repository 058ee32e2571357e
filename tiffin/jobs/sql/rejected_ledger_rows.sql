select courier_id, settlement_year, settlement_month, orders_count, flags.*
from ledger_candidates
where unit = 'line' and (flags.bad_year or flags.negative_amount or flags.too_large)
