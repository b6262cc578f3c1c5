-- per product: rows in, routes, netted edges, edges out, quantity in and out, percent removed
WITH after AS @compress_exact@,
t AS (SELECT product_id, CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
                              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q FROM transfer_edges),
i AS (SELECT product_id, count(*) AS rows_in, sum(q) AS quantity_in FROM t GROUP BY ALL),
r AS (SELECT product_id, count(*) AS routes FROM @merge_parallel@ GROUP BY ALL),
n AS (SELECT product_id, count(*) AS netted_edges FROM @net_bilateral@ GROUP BY ALL),
o AS (SELECT product_id, count(*) AS edges_out, sum(quantity) AS quantity_out FROM after GROUP BY ALL)
SELECT i.product_id, i.rows_in, coalesce(r.routes, 0) AS routes, coalesce(n.netted_edges, 0) AS netted_edges,
       coalesce(o.edges_out, 0) AS edges_out, CAST(i.quantity_in AS DOUBLE) AS quantity_in,
       CAST(coalesce(o.quantity_out, 0) AS DOUBLE) AS quantity_out,
       CAST(round(CAST(i.rows_in - coalesce(o.edges_out, 0) AS DECIMAL(38,10)) * 100 / i.rows_in, 2) AS DOUBLE)
         AS percent_removed
FROM i LEFT JOIN r USING (product_id) LEFT JOIN n USING (product_id) LEFT JOIN o USING (product_id)
