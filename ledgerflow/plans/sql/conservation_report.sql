-- one row: mismatched accounts, magnitudes, whether positions are kept
WITH p AS @positions_exact@,
m AS (SELECT count(*) FILTER (WHERE abs(before - after) > 0.00000001) AS mismatched,
             coalesce(sum(abs(before)), 0) AS mb, coalesce(sum(abs(after)), 0) AS ma FROM p)
SELECT mismatched AS mismatched_accounts, CAST(mb AS DOUBLE) AS magnitude_before, CAST(ma AS DOUBLE) AS magnitude_after,
       mismatched = 0 AND abs(mb - ma) <= 0.000001 AS passed
FROM m
