-- each account's position before and after netting, signed difference
SELECT product_id, account, CAST(before AS DOUBLE) AS before, CAST(after AS DOUBLE) AS after,
       CAST(before - after AS DOUBLE) AS difference
FROM @positions_exact@
