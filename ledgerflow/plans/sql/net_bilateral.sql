-- one edge per account pair: forward minus reverse route totals, each counted when above 1e-10
WITH kept AS (
  SELECT product_id, acc_from, acc_to,
         CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
  FROM transfer_edges
  WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to
), routes AS (
  SELECT product_id, acc_from, acc_to, SUM(q) AS total
  FROM kept GROUP BY ALL HAVING SUM(q) > 0.0000000001
), nets AS (
  SELECT product_id, least(acc_from, acc_to) AS lo, greatest(acc_from, acc_to) AS hi,
         SUM(CASE WHEN acc_from < acc_to THEN total ELSE -total END) AS net
  FROM routes GROUP BY ALL
)
SELECT product_id,
       CASE WHEN net > 0 THEN lo ELSE hi END AS acc_from,
       CASE WHEN net > 0 THEN hi ELSE lo END AS acc_to,
       CAST(abs(net) AS DOUBLE) AS quantity
FROM nets WHERE abs(net) > 0.0000000001
