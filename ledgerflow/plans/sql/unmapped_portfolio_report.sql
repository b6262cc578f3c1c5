-- portfolios of valid leg records that no valid map entry resolves
WITH m AS @json_account_map_scan@,
v AS (SELECT DISTINCT source_file, leg_order FROM @validate_legs@),
l AS (SELECT DISTINCT ON (source_file, leg_order) t.* FROM transfer_legs t
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source_file = t.source_file AND v.leg_order = t.leg_order))
SELECT portfolio, count(*) AS legs, count(DISTINCT transfer_id) AS transfers, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM l WHERE portfolio NOT IN (SELECT portfolio FROM m) GROUP BY portfolio
