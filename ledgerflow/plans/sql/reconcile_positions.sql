-- accounts whose position moved by more than 1e-8
SELECT product_id, account, CAST(before AS DOUBLE) AS before, CAST(after AS DOUBLE) AS after,
       CAST(abs(before - after) AS DOUBLE) AS difference
FROM @positions_exact@ WHERE abs(before - after) > 0.00000001
