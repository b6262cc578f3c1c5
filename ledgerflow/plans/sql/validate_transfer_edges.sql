-- per product and rule, rows unfit for netting
SELECT product_id, rule, count(*) AS rows FROM (
  SELECT product_id, 'acc_from_null' AS rule FROM transfer_edges WHERE acc_from IS NULL
  UNION ALL SELECT product_id, 'acc_to_null' FROM transfer_edges WHERE acc_to IS NULL
  UNION ALL SELECT product_id, 'self_transfer' FROM transfer_edges WHERE acc_from = acc_to
  UNION ALL SELECT product_id, 'quantity_null' FROM transfer_edges WHERE quantity IS NULL
  UNION ALL SELECT product_id, 'quantity_not_finite' FROM transfer_edges WHERE NOT isfinite(quantity)
  UNION ALL SELECT product_id, 'quantity_negative' FROM transfer_edges WHERE quantity < 0
  UNION ALL SELECT product_id, 'quantity_dust' FROM transfer_edges
            WHERE isfinite(quantity) AND quantity >= 0 AND CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) <= 0.0000000001
) GROUP BY ALL
