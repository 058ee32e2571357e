select * exclude (unit, flags)
from ledger_candidates
where unit = 'line' and not (flags.bad_year or flags.negative_amount or flags.too_large)
