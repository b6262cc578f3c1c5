-- every pair of valid legs with the exact total, the netted and the settled quantity of its route
WITH p AS @landed_pairs@,
t AS (SELECT product_id, acc_from, acc_to, sum(coalesce(quantity, 0)) AS total FROM p
      WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to GROUP BY ALL),
r AS (SELECT t.*, coalesce(n.quantity, 0) AS netted, coalesce(s.quantity, 0) AS settled
      FROM t LEFT JOIN @bilateral_obligations_from_legs@ n USING (product_id, acc_from, acc_to)
      LEFT JOIN @settle_leg_table@ s USING (product_id, acc_from, acc_to))
SELECT p.transfer_id, p.product_id, p.acc_from, p.acc_to, p.quantity,
       CASE WHEN p.acc_from IS NULL OR p.acc_to IS NULL THEN 'missing_end' WHEN p.acc_from = p.acc_to THEN 'self'
            WHEN r.total <= 0.0000000001 THEN 'dropped' WHEN r.netted = 0 THEN 'offset' WHEN r.settled = 0 THEN 'cancelled'
            ELSE 'settled' END AS outcome,
       CAST(r.total AS DECIMAL(38,12)) AS route_total, CAST(r.netted AS DECIMAL(38,12)) AS route_netted,
       CAST(r.settled AS DECIMAL(38,12)) AS route_settled
FROM p LEFT JOIN r USING (product_id, acc_from, acc_to)
