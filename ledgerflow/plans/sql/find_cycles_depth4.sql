-- directed cycles of three or four netted edges, with their bottleneck
WITH e AS (SELECT product_id, acc_from AS a, acc_to AS b, CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) AS q
           FROM @net_bilateral@),
c AS (SELECT product_id, path, unnest(range(1, len(path) + 1)) AS i FROM @short_cycle_list@)
SELECT c.product_id, c.path, CAST(len(c.path) AS INTEGER) AS length, min(e.q)::DOUBLE AS bottleneck
FROM c JOIN e ON e.product_id = c.product_id AND e.a = c.path[c.i] AND e.b = c.path[c.i % len(c.path) + 1]
GROUP BY c.product_id, c.path
