-- transfers whose two accounts are present and differ
SELECT product_id, acc_from, acc_to, quantity
FROM transfer_edges
WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to
