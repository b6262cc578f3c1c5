-- the pairs that both sides of completed on a day, netted on their own with three-edge cycle cancellation
SELECT CAST(product_id[1] AS DATE) AS settle_date, product_id[2] AS product_id, acc_from, acc_to,
       CAST(quantity AS DECIMAL(38,12)) AS quantity
FROM @compress_exact|netting_input=each_day_transfers@
