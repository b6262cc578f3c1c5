-- pairs of valid leg records netted with three-edge cycle cancellation
SELECT product_id, acc_from, acc_to, CAST(quantity AS DECIMAL(38,12)) AS quantity
FROM @compress_exact|netting_input=landed_transfers@
