-- directed triangles of the netted edges e, from their smallest account
SELECT e1.product_id, [e1.a, e1.b, e2.b] AS path
FROM e e1
JOIN e e2 ON e2.product_id = e1.product_id AND e2.a = e1.b AND e2.b > e1.a
JOIN e e3 ON e3.product_id = e1.product_id AND e3.a = e2.b AND e3.b = e1.a
WHERE e1.b > e1.a
