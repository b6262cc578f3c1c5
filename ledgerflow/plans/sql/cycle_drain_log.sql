-- every triangle with the amount drained at its visit, visits numbered by path within a product
WITH d AS (SELECT DISTINCT product_id, path, drained FROM @cancellation_rounds@ WHERE path IS NOT NULL)
SELECT product_id, path, row_number() OVER (PARTITION BY product_id ORDER BY path) AS visit,
       CAST(drained AS DOUBLE) AS drained
FROM d
