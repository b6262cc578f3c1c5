-- positions under the latest map against those under the map that was valid when each leg arrived
WITH v AS (SELECT DISTINCT source_file, leg_order FROM @validate_legs@),
l AS (SELECT DISTINCT ON (source_file, leg_order) t.* FROM transfer_legs t
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source_file = t.source_file AND v.leg_order = t.leg_order)),
m AS @json_account_map_scan@,
h AS (SELECT portfolio, received_at AS since, (list(account ORDER BY doc_id DESC, entry DESC))[1] AS account
      FROM @valid_map_entries@ GROUP BY ALL),
r AS (SELECT l.*, m.account AS now, h.account AS was, CAST(l.quantity AS DECIMAL(28,12)) AS qd
      FROM l LEFT JOIN m ON m.portfolio = l.portfolio
      ASOF LEFT JOIN h ON h.portfolio = l.portfolio AND h.since <= l.received_at),
p AS (
  SELECT product_id, (list(now ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'SELL'))[1] AS now_from,
         (list(now ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'BUY'))[1] AS now_to,
         (list(was ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'SELL'))[1] AS was_from,
         (list(was ORDER BY received_at, source_file, leg_order) FILTER (WHERE side = 'BUY'))[1] AS was_to,
         (list(qd ORDER BY received_at, source_file, leg_order))[1] AS q
  FROM r GROUP BY transfer_id, product_id
), d AS (
  SELECT product_id, now_to AS account, q AS restated, 0 AS booked FROM p UNION ALL SELECT product_id, now_from, -q, 0 FROM p
  UNION ALL SELECT product_id, was_to, 0, q FROM p UNION ALL SELECT product_id, was_from, 0, -q FROM p
), s AS (
  SELECT product_id, account, CASE WHEN abs(sum(booked)) > 0.0000000001 THEN sum(booked) ELSE 0 END AS booked,
         CASE WHEN abs(sum(restated)) > 0.0000000001 THEN sum(restated) ELSE 0 END AS restated
  FROM d WHERE account IS NOT NULL GROUP BY ALL
)
SELECT product_id, account, CAST(booked AS DECIMAL(38,12)) AS booked, CAST(restated AS DECIMAL(38,12)) AS restated,
       CAST(restated - booked AS DECIMAL(38,12)) AS correction
FROM s WHERE abs(restated - booked) > 0.00000001
