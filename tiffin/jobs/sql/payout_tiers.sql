-- A courier's share and minimum, for mean ratings from low up to but not including high.
select * from (
    values (0, 4, 0.05, 100), (4, 4.5, 0.07, 150), (4.5, 4.9, 0.08, 175), (4.9, 6, 0.10, 200)
) tiers (low, high, share, minimum)
