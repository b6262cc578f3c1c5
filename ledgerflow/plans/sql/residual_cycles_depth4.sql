-- four-edge cycles left after three-edge cancellation, written from their smallest account
WITH e AS (SELECT product_id, acc_from AS a, acc_to AS b, quantity AS q FROM @compress_exact@)
SELECT e1.product_id, [e1.a, e1.b, e2.b, e3.b] AS path, CAST(least(e1.q, e2.q, e3.q, e4.q) AS DOUBLE) AS bottleneck
FROM e e1
JOIN e e2 ON e2.product_id = e1.product_id AND e2.a = e1.b AND e2.b > e1.a
JOIN e e3 ON e3.product_id = e1.product_id AND e3.a = e2.b AND e3.b > e1.a AND e3.b <> e1.b
JOIN e e4 ON e4.product_id = e1.product_id AND e4.a = e3.b AND e4.b = e1.a
WHERE e1.b > e1.a
