-- pairs of valid leg records as transfers with exact quantities; a null quantity counts 0
SELECT product_id, acc_from, acc_to, CAST(coalesce(quantity, 0) AS DECIMAL(38,18)) AS q FROM @landed_pairs@
