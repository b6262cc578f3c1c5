-- per leg file: first arrival, rows, records, invalid records, transfers and products
WITH v AS (SELECT DISTINCT source_file, leg_order, true AS bad FROM @validate_legs@)
SELECT t.source_file, min(t.received_at) AS received_at, count(*) AS rows, count(DISTINCT t.leg_order) AS records,
       count(DISTINCT CASE WHEN v.bad THEN t.leg_order END) AS invalid_records,
       count(DISTINCT t.transfer_id) AS transfers, count(DISTINCT t.product_id) AS products
FROM transfer_legs t LEFT JOIN v ON v.source_file = t.source_file AND v.leg_order = t.leg_order
GROUP BY t.source_file
