-- per (transfer_id, product_id): first SELL account, first BUY account, first leg's quantity
WITH r AS @resolve_accounts@,
q AS (SELECT *, CASE WHEN coalesce((quantity <> '' AND regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(quantity AS DOUBLE)) < 1e16), false) THEN CAST(quantity AS DECIMAL(28,12)) END AS qd FROM r)
SELECT transfer_id, product_id,
       count(DISTINCT side) + max(CASE WHEN side IS NULL THEN 1 ELSE 0 END) AS side_count,
       (list(account ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'SELL'))[1] AS acc_from,
       (list(account ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'BUY'))[1] AS acc_to,
       (list(qd ORDER BY received_at, source_file, leg_order))[1] AS quantity
FROM q GROUP BY transfer_id, product_id
