-- pairs of the legs of each file without invalid records, ordered by leg_order, keyed by [file, product]
WITH m AS (@json_account_map_scan@),
v AS (SELECT DISTINCT source_file FROM @validate_legs@),
l AS (SELECT t.* FROM transfer_legs t WHERE t.source_file NOT IN (SELECT source_file FROM v)),
r AS (SELECT l.*, m.account, CAST(l.quantity AS DECIMAL(28,12)) AS qd FROM l LEFT JOIN m ON m.portfolio = l.portfolio),
p AS (
  SELECT source_file, transfer_id, product_id,
         (list(account ORDER BY leg_order) FILTER (WHERE side = 'SELL'))[1] AS acc_from,
         (list(account ORDER BY leg_order) FILTER (WHERE side = 'BUY'))[1] AS acc_to,
         (list(qd ORDER BY leg_order))[1] AS quantity
  FROM r GROUP BY source_file, transfer_id, product_id
)
SELECT [source_file, product_id] AS product_id, acc_from, acc_to, CAST(coalesce(quantity, 0) AS DECIMAL(38,18)) AS q
FROM p
