-- leg files refused as settlement batches, with their violations and invalid records
SELECT source_file, count(*) AS violations, count(DISTINCT leg_order) AS invalid_records
FROM @validate_legs@ GROUP BY ALL
