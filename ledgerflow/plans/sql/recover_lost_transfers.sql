-- transfers that pair with two known accounts only once their legs are cleaned
WITH netted AS (
  SELECT translate(trim(transfer_id, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS transfer_id,
         translate(trim(product_id, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id
  FROM @landed_pairs@ WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL
), found AS (
  WITH transfer_legs AS @clean_legs@ SELECT * FROM @landed_pairs@
)
SELECT transfer_id, product_id, acc_from, acc_to, quantity FROM found f
WHERE acc_from <> acc_to AND NOT EXISTS (SELECT 1 FROM netted n WHERE n.transfer_id = f.transfer_id AND n.product_id = f.product_id)
