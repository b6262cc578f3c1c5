-- pairs of valid legs with the day by whose end both sides had arrived, keyed by [day, product]
WITH v AS (SELECT DISTINCT source_file, leg_order FROM @validate_legs@),
s AS (
  SELECT transfer_id, product_id, CAST(greatest(min(received_at) FILTER (WHERE side = 'SELL'),
                                                min(received_at) FILTER (WHERE side = 'BUY')) AS DATE) AS day
  FROM transfer_legs t WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source_file = t.source_file AND v.leg_order = t.leg_order)
  GROUP BY ALL HAVING count(*) FILTER (WHERE side = 'SELL') > 0 AND count(*) FILTER (WHERE side = 'BUY') > 0
)
SELECT [CAST(day AS VARCHAR), product_id] AS product_id, acc_from, acc_to, CAST(coalesce(quantity, 0) AS DECIMAL(38,18)) AS q
FROM @landed_pairs@ JOIN s USING (transfer_id, product_id)
