-- netted transfers with the fixed batch id, as written and read back
SELECT product_id, acc_from, acc_to, quantity, '5f0c2a9e-0000-4000-8000-000000000001' AS batch_id
FROM @compress_transfers@
