-- summed absolute positions before and after netting
WITH m AS (SELECT coalesce(sum(abs(before)), 0) AS mb, coalesce(sum(abs(after)), 0) AS ma FROM @positions_exact@)
SELECT CAST(mb AS DOUBLE) AS magnitude_before, CAST(ma AS DOUBLE) AS magnitude_after,
       CAST(abs(mb - ma) AS DOUBLE) AS difference, abs(mb - ma) <= 0.000001 AS passed
FROM m
