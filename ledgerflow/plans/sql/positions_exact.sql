-- positions before (all transfers) and after (cancellation output), exact, flat ones zeroed
WITH after AS @compress_exact@,
t AS (
  SELECT product_id, acc_from, acc_to,
         CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
  FROM transfer_edges
), d AS (
  SELECT product_id, acc_from AS account, -q AS b, 0::DECIMAL(38,18) AS a FROM t WHERE acc_from IS NOT NULL
  UNION ALL SELECT product_id, acc_to, q, 0::DECIMAL(38,18) FROM t WHERE acc_to IS NOT NULL
  UNION ALL SELECT product_id, acc_from, 0::DECIMAL(38,18), -quantity FROM after
  UNION ALL SELECT product_id, acc_to, 0::DECIMAL(38,18), quantity FROM after
), s AS (SELECT product_id, account, sum(b) AS nb, sum(a) AS na FROM d GROUP BY ALL)
SELECT product_id, account,
       CASE WHEN abs(nb) > 0.0000000001 THEN nb ELSE 0 END AS before,
       CASE WHEN abs(na) > 0.0000000001 THEN na ELSE 0 END AS after
FROM s WHERE abs(nb) > 0.0000000001 OR abs(na) > 0.0000000001
