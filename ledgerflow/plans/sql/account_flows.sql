-- gross inflow and outflow of every non-null end of a transfer
WITH t AS (
  SELECT product_id, acc_from, acc_to,
         CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
  FROM transfer_edges
), e AS (
  SELECT product_id, acc_from AS account, 0::DECIMAL(38,18) AS i, q AS o FROM t WHERE acc_from IS NOT NULL
  UNION ALL
  SELECT product_id, acc_to AS account, q AS i, 0::DECIMAL(38,18) AS o FROM t WHERE acc_to IS NOT NULL
)
SELECT product_id, account, CAST(SUM(i) AS DOUBLE) AS inflow, CAST(SUM(o) AS DOUBLE) AS outflow
FROM e GROUP BY ALL
