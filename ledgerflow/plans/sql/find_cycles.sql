-- directed triangles of the netted graph, written from their smallest account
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
), e AS (
  SELECT product_id, CASE WHEN net > 0 THEN lo ELSE hi END AS a, CASE WHEN net > 0 THEN hi ELSE lo END AS b,
         abs(net) AS q
  FROM nets WHERE abs(net) > 0.0000000001
)
SELECT e1.product_id, [e1.a, e1.b, e2.b] AS path, 3 AS length,
       CAST(least(e1.q, e2.q, e3.q) AS DOUBLE) AS bottleneck
FROM e e1
JOIN e e2 ON e2.product_id = e1.product_id AND e2.a = e1.b AND e2.b > e1.a
JOIN e e3 ON e3.product_id = e1.product_id AND e3.a = e2.b AND e3.b = e1.a
WHERE e1.b > e1.a
