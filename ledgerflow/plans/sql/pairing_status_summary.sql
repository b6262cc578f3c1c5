-- transfers and legs per strict pairing status
SELECT status, count(*) AS transfers, sum(legs) AS legs FROM @strict_pairs@ GROUP BY status
