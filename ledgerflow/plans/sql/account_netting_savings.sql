-- per account: gross deliveries and receipts before (self transfers dropped) and after netting
WITH after AS @compress_exact@,
b AS (
  SELECT product_id, acc_from, acc_to,
         CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
              ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
  FROM transfer_edges WHERE acc_from IS NOT NULL AND acc_to IS NOT NULL AND acc_from <> acc_to
), z AS (SELECT 0::DECIMAL(38,18) AS z),
d AS (
  SELECT product_id, acc_from AS account, q AS ob, z AS ib, z AS oa, z AS ia, true AS seen FROM b, z
  UNION ALL SELECT product_id, acc_to, z, q, z, z, true FROM b, z
  UNION ALL SELECT product_id, acc_from, z, z, quantity, z, false FROM after, z
  UNION ALL SELECT product_id, acc_to, z, z, z, quantity, false FROM after, z
)
SELECT product_id, account, CAST(sum(ob) AS DOUBLE) AS out_before, CAST(sum(ib) AS DOUBLE) AS in_before,
       CAST(sum(oa) AS DOUBLE) AS out_after, CAST(sum(ia) AS DOUBLE) AS in_after
FROM d GROUP BY ALL HAVING bool_or(seen)
