-- each valid record once, text kept, quantity rounded half up to 12 places
WITH r AS (SELECT DISTINCT ON (source_file, leg_order) * FROM transfer_legs),
v AS (SELECT DISTINCT source_file, leg_order FROM @validate_legs@)
SELECT r.source_file, r.leg_order, r.received_at, r.transfer_id, r.product_id, r.portfolio, r.side,
       CAST(r.quantity AS DECIMAL(28,12)) AS quantity
FROM r WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source_file = r.source_file AND v.leg_order = r.leg_order)
