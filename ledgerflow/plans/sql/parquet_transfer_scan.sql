-- every paired transfer unchanged
SELECT product_id, acc_from, acc_to, quantity FROM transfer_edges
