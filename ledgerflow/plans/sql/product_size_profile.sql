-- per product: rows, accounts, routes, netted edges and triangles
WITH r AS (SELECT product_id, count(*) AS rows FROM transfer_edges GROUP BY ALL),
a AS (SELECT product_id, count(DISTINCT account) AS accounts
      FROM (SELECT product_id, acc_from AS account FROM transfer_edges
            UNION ALL SELECT product_id, acc_to FROM transfer_edges) WHERE account IS NOT NULL GROUP BY ALL),
m AS (SELECT product_id, count(*) AS routes FROM @merge_parallel@ GROUP BY ALL),
n AS (SELECT product_id, count(*) AS netted_edges FROM @net_bilateral@ GROUP BY ALL),
c AS (SELECT product_id, count(*) AS triangles FROM @find_cycles@ GROUP BY ALL)
SELECT r.product_id, r.rows, coalesce(a.accounts, 0) AS accounts, coalesce(m.routes, 0) AS routes,
       coalesce(n.netted_edges, 0) AS netted_edges, coalesce(c.triangles, 0) AS triangles
FROM r LEFT JOIN a USING (product_id) LEFT JOIN m USING (product_id) LEFT JOIN n USING (product_id)
LEFT JOIN c USING (product_id)
