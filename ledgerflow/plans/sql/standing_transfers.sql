-- for each day on which a product has settling pairs, all its pairs until then, keyed by [day, product]
WITH t AS @each_day_transfers@, d AS (SELECT DISTINCT product_id AS key FROM t)
SELECT d.key AS product_id, acc_from, acc_to, q FROM t JOIN d ON d.key[2] = t.product_id[2] AND d.key[1] >= t.product_id[1]
