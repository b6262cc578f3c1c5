-- strict pairing per transfer_id: the first failing check, or ok
SELECT transfer_id, status, product_id, acc_from, acc_to, quantity FROM @strict_pairs@
