-- inflow minus outflow per account, omitting |net| <= 1e-10
WITH t AS (
  SELECT product_id, acc_from, acc_to,
         CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
  FROM transfer_edges
), e AS (
  SELECT product_id, acc_from AS account, -q AS d FROM t WHERE acc_from IS NOT NULL
  UNION ALL
  SELECT product_id, acc_to AS account, q AS d FROM t WHERE acc_to IS NOT NULL
)
SELECT product_id, account, CAST(SUM(d) AS DOUBLE) AS net_balance
FROM e GROUP BY ALL HAVING abs(SUM(d)) > 0.0000000001
