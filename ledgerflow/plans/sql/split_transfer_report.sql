-- transfers whose legs came in two or more files
SELECT transfer_id, count(DISTINCT source_file) AS files,
       CAST(min(received_at) AS TIMESTAMP) AS first_received, CAST(max(received_at) AS TIMESTAMP) AS last_received,
       CAST(floor(date_diff('microsecond', min(received_at), max(received_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM transfer_legs
WHERE transfer_id IS NOT NULL
GROUP BY transfer_id
HAVING count(DISTINCT source_file) >= 2
