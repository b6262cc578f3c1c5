-- strict pairing per transfer_id with the number of its legs (each record once)
WITH m AS @json_account_map_scan@,
d AS (SELECT DISTINCT ON (source_file, leg_order) * FROM transfer_legs),
r AS (SELECT d.*, m.account, coalesce((quantity <> '' AND regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(quantity AS DOUBLE)) < 1e16), false) AS num FROM d LEFT JOIN m ON m.portfolio = d.portfolio),
g AS (
  SELECT transfer_id, count(*) AS legs, count(*) FILTER (WHERE side = 'SELL') AS sells,
         count(*) FILTER (WHERE side = 'BUY') AS buys, count(*) FILTER (WHERE NOT num) AS not_numeric,
         min(CASE WHEN num THEN CAST(quantity AS DECIMAL(38,22)) END) AS lo,
         max(CASE WHEN num THEN CAST(quantity AS DECIMAL(38,22)) END) AS hi,
         -- values that differ beyond 22 places differ as doubles
         count(DISTINCT CASE WHEN num THEN CAST(quantity AS DOUBLE) END) AS doubles,
         count(*) FILTER (WHERE account IS NULL) AS unmapped,
         first(product_id) FILTER (WHERE side = 'SELL') AS sell_product,
         first(account) FILTER (WHERE side = 'SELL') AS sell_account,
         first(CASE WHEN num THEN CAST(quantity AS DECIMAL(28,12)) END) FILTER (WHERE side = 'SELL') AS sell_quantity,
         first(account) FILTER (WHERE side = 'BUY') AS buy_account
  FROM r GROUP BY transfer_id
)
SELECT transfer_id,
       CASE WHEN legs <> 2 THEN 'leg_count' WHEN NOT (sells = 1 AND buys = 1) THEN 'sides'
            WHEN not_numeric > 0 OR lo <> hi OR doubles > 1 THEN 'quantity_mismatch' WHEN unmapped > 0 THEN 'unmapped' ELSE 'ok' END AS status,
       CASE WHEN legs = 2 AND sells = 1 AND buys = 1 THEN sell_product END AS product_id,
       CASE WHEN legs = 2 AND sells = 1 AND buys = 1 THEN sell_account END AS acc_from,
       CASE WHEN legs = 2 AND sells = 1 AND buys = 1 THEN buy_account END AS acc_to,
       CASE WHEN legs = 2 AND sells = 1 AND buys = 1 THEN sell_quantity END AS quantity,
       legs
FROM g
