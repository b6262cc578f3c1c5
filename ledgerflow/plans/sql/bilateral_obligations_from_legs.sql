-- bilateral net obligations of the pairs of valid legs
WITH p AS (SELECT product_id, acc_from, acc_to, coalesce(quantity, 0) AS q FROM @landed_pairs@
           WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to),
routes AS (SELECT product_id, acc_from, acc_to, sum(q) AS total FROM p GROUP BY ALL HAVING sum(q) > 0.0000000001),
nets AS (SELECT product_id, least(acc_from, acc_to) AS lo, greatest(acc_from, acc_to) AS hi,
                sum(CASE WHEN acc_from < acc_to THEN total ELSE -total END) AS net FROM routes GROUP BY ALL)
SELECT product_id, CASE WHEN net > 0 THEN lo ELSE hi END AS acc_from, CASE WHEN net > 0 THEN hi ELSE lo END AS acc_to,
       CAST(abs(net) AS DECIMAL(38,12)) AS quantity
FROM nets WHERE abs(net) > 0.0000000001
