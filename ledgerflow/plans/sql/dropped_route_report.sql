-- routes whose exact total is at most 1e-10
WITH kept AS (
  SELECT product_id, acc_from, acc_to,
         CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
  FROM transfer_edges
  WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to
)
SELECT product_id, acc_from, acc_to, CAST(SUM(q) AS DOUBLE) AS total,
       CASE WHEN SUM(q) < 0 THEN 'negative' ELSE 'dust' END AS reason
FROM kept GROUP BY product_id, acc_from, acc_to HAVING SUM(q) <= 0.0000000001
