-- validation failures per field and rule
SELECT field, rule, count(*) AS records, count(DISTINCT source_file) AS files, min(value) AS example
FROM @validate_legs@ GROUP BY ALL
