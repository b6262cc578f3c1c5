-- netted edges of every product, and how its cycles are cancelled when 100 edges fit a task
WITH n AS (SELECT product_id, count(*) AS edges FROM @net_bilateral@ GROUP BY ALL),
p AS (SELECT DISTINCT product_id FROM transfer_edges)
SELECT p.product_id, coalesce(n.edges, 0) AS netted_edges,
       CASE WHEN coalesce(n.edges, 0) <= 2 THEN 'none' WHEN n.edges <= 100 THEN 'task' ELSE 'rounds' END AS strategy
FROM p LEFT JOIN n ON n.product_id IS NOT DISTINCT FROM p.product_id
