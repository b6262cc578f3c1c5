-- residual edges after three-edge cycle cancellation, rounded to double
SELECT product_id, acc_from, acc_to, CAST(quantity AS DOUBLE) AS quantity FROM @compress_exact@
