-- net position of each account implied by the pairs of valid legs
WITH p AS (SELECT product_id, acc_from, acc_to, coalesce(quantity, 0) AS q FROM @landed_pairs@),
d AS (SELECT product_id, acc_to AS account, q AS d FROM p WHERE acc_to IS NOT NULL
      UNION ALL SELECT product_id, acc_from, -q FROM p WHERE acc_from IS NOT NULL)
SELECT product_id, account, CAST(sum(d) AS DECIMAL(38,12)) AS net_balance
FROM d GROUP BY ALL HAVING abs(sum(d)) > 0.0000000001
