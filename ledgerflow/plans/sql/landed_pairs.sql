-- pairs of the valid leg records, accounts from the effective map
WITH m AS @json_account_map_scan@,
v AS (SELECT DISTINCT source_file, leg_order FROM @validate_legs@),
l AS (SELECT DISTINCT ON (source_file, leg_order) t.* FROM transfer_legs t
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source_file = t.source_file AND v.leg_order = t.leg_order)),
r AS (SELECT l.*, m.account, CAST(l.quantity AS DECIMAL(28,12)) AS qd FROM l LEFT JOIN m ON m.portfolio = l.portfolio)
SELECT transfer_id, product_id,
       (list(account ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'SELL'))[1] AS acc_from,
       (list(account ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'BUY'))[1] AS acc_to,
       (list(qd ORDER BY received_at, source_file, leg_order))[1] AS quantity
FROM r GROUP BY transfer_id, product_id
