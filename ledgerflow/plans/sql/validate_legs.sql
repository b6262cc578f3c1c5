-- every rule each leg record breaks
WITH r AS (SELECT DISTINCT ON (source_file, leg_order) * FROM transfer_legs),
f AS (
  SELECT source_file, leg_order, 'transfer_id' AS field, transfer_id AS value FROM r
  UNION ALL SELECT source_file, leg_order, 'product_id', product_id FROM r
  UNION ALL SELECT source_file, leg_order, 'portfolio', portfolio FROM r
  UNION ALL SELECT source_file, leg_order, 'side', side FROM r
  UNION ALL SELECT source_file, leg_order, 'quantity', quantity FROM r
)
SELECT source_file, leg_order, field, 'present' AS rule, NULL::VARCHAR AS value FROM f WHERE value IS NULL
UNION ALL
SELECT source_file, leg_order, field, 'non_empty', value FROM f WHERE value = ''
UNION ALL
SELECT source_file, leg_order, field, 'side', value FROM f
WHERE field = 'side' AND value <> '' AND value NOT IN ('BUY', 'SELL')
UNION ALL
SELECT source_file, leg_order, field, 'numeric', value FROM f
WHERE field = 'quantity' AND value <> '' AND NOT coalesce(
  regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND abs(TRY_CAST(value AS DOUBLE)) < 1e16, false)
