-- residual edges after three-edge cycle cancellation, exact decimals
SELECT product_id, a AS acc_from, b AS acc_to, q AS quantity
FROM @cancellation_rounds@ WHERE fin AND q > 0.0000000001
