-- pairs of valid legs that netting drops: an end missing or both ends one account
SELECT transfer_id, product_id,
       CASE WHEN acc_from IS NULL THEN 'null_from' WHEN acc_to IS NULL THEN 'null_to' ELSE 'self' END AS reason,
       acc_from, acc_to, quantity
FROM @landed_pairs@ WHERE acc_from IS NULL OR acc_to IS NULL OR acc_from = acc_to
