-- distinct non-null senders and receivers per product
SELECT DISTINCT product_id, account FROM (
  SELECT product_id, acc_from AS account FROM transfer_edges
  UNION ALL
  SELECT product_id, acc_to AS account FROM transfer_edges
) WHERE account IS NOT NULL
