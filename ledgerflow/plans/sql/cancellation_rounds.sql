-- cancellation rounds over the netted edges and their listed cycles (triangles by default): in each round every live cycle that is the
-- earliest live cycle, by length then path, on all of its edges drains its bottleneck; a cycle whose
-- bottleneck is at most 1e-10 is done with nothing drained; a product without live cycles is final
WITH RECURSIVE kept AS (
  SELECT product_id, acc_from, acc_to, q FROM @netting_input@
  WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to
), routes AS (
  SELECT product_id, acc_from, acc_to, SUM(q) AS total FROM kept GROUP BY ALL HAVING SUM(q) > 0.0000000001
), nets AS (
  SELECT product_id, least(acc_from, acc_to) AS lo, greatest(acc_from, acc_to) AS hi,
         SUM(CASE WHEN acc_from < acc_to THEN total ELSE -total END) AS net
  FROM routes GROUP BY ALL
), e AS (
  SELECT product_id, CASE WHEN net > 0 THEN lo ELSE hi END AS a, CASE WHEN net > 0 THEN hi ELSE lo END AS b,
         CAST(abs(net) AS DECIMAL(38,18)) AS q
  FROM nets WHERE abs(net) > 0.0000000001
), tri AS (
  SELECT product_id, path, list_prepend(CAST(len(path) AS VARCHAR), path) AS prio FROM @cycle_list@
), inc AS (
  SELECT product_id, path, prio, path[i] AS a, path[i % len(path) + 1] AS b
  FROM (SELECT product_id, path, prio, unnest(range(1, len(path) + 1)) AS i FROM tri)
), st(it, product_id, a, b, q, path, drained, fin) AS (
  SELECT 0, product_id, a, b, q, NULL::VARCHAR[], NULL::DECIMAL(38,18), false FROM e
  UNION ALL
  (
  WITH cur_edges AS (SELECT product_id, a, b, q FROM st WHERE path IS NULL AND NOT fin),
  done AS (SELECT product_id, path, drained FROM st WHERE path IS NOT NULL),
  live AS (
    SELECT i.* FROM inc i
    WHERE i.product_id IN (SELECT product_id FROM cur_edges)
      AND NOT EXISTS (SELECT 1 FROM done d WHERE d.product_id = i.product_id AND d.path = i.path)
  ),
  cur AS (SELECT l.product_id, l.path, l.prio, l.a, l.b, c.q FROM live l JOIN cur_edges c USING (product_id, a, b)),
  bott AS (SELECT product_id, path, min(q) AS m FROM cur GROUP BY ALL),
  alive AS (SELECT c.* FROM cur c JOIN bott b USING (product_id, path) WHERE b.m > 0.0000000001),
  firsts AS (SELECT product_id, a, b, min(prio) AS f FROM alive GROUP BY ALL),
  chosen AS (
    SELECT a.product_id, a.path FROM alive a JOIN firsts f USING (product_id, a, b)
    GROUP BY ALL HAVING bool_and(a.prio = f.f)
  ),
  drains AS (
    SELECT b.product_id, b.path, CASE WHEN b.m > 0.0000000001 THEN b.m ELSE 0 END AS drained
    FROM bott b
    WHERE b.m <= 0.0000000001 OR EXISTS (SELECT 1 FROM chosen c WHERE c.product_id = b.product_id AND c.path = b.path)
  ),
  cuts AS (
    SELECT i.product_id, i.a, i.b, d.drained FROM inc i JOIN drains d USING (product_id, path) WHERE d.drained > 0
  ),
  busy AS (SELECT DISTINCT product_id FROM bott)
  SELECT (SELECT max(it) FROM st) + 1, c.product_id, c.a, c.b,
         CAST(c.q - coalesce(x.drained, 0) AS DECIMAL(38,18)), NULL::VARCHAR[], NULL::DECIMAL(38,18),
         c.product_id NOT IN (SELECT product_id FROM busy)
  FROM cur_edges c LEFT JOIN cuts x USING (product_id, a, b)
  UNION ALL
  SELECT (SELECT max(it) FROM st) + 1, product_id, NULL, NULL, NULL, path, drained, false FROM done
  WHERE product_id IN (SELECT product_id FROM busy)
  UNION ALL
  SELECT (SELECT max(it) FROM st) + 1, product_id, NULL, NULL, NULL, path, CAST(drained AS DECIMAL(38,18)), false FROM drains
  )
)
SELECT * FROM st
