-- numbered positions implied by the landed pairs and by their netted transfers
WITH t AS (
  SELECT product_id, acc_from, acc_to, q AS b, 0 AS a FROM @landed_transfers@
  UNION ALL SELECT product_id, acc_from, acc_to, 0, quantity FROM @settle_leg_table@
), s AS (
  SELECT product_id, account, CAST(sum(b) AS DECIMAL(38,12)) AS b, CAST(sum(a) AS DECIMAL(38,12)) AS a FROM (
    SELECT product_id, acc_to AS account, b, a FROM t UNION ALL SELECT product_id, acc_from, -b, -a FROM t
  ) WHERE account IS NOT NULL GROUP BY ALL
), p AS (
  SELECT product_id, account, CASE WHEN abs(b) > 0.0000000001 THEN b ELSE 0 END AS before,
         CASE WHEN abs(a) > 0.0000000001 THEN a ELSE 0 END AS after FROM s
)
SELECT row_number() OVER (ORDER BY product_id, account) AS line, product_id, account, before, after, before - after AS difference,
       abs(before - after) > 0.00000001 AS moved
FROM p WHERE before <> 0 OR after <> 0
