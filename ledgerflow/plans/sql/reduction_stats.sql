-- how far netting shrank the transfers
WITH after AS @compress_exact@,
c AS (SELECT (SELECT count(*) FROM transfer_edges) AS n_in, (SELECT count(*) FROM after) AS n_out,
             (SELECT count(DISTINCT product_id) FROM transfer_edges) AS products,
             (SELECT coalesce(sum(quantity), 0) FROM after) AS q_out)
SELECT n_in AS transfers_in, n_out AS transfers_out,
       CASE WHEN n_in = 0 THEN NULL ELSE CAST(round(CAST(n_in - n_out AS DECIMAL(38,10)) * 100 / n_in, 2) AS DOUBLE) END
         AS percent_removed,
       products, CAST(q_out AS DOUBLE) AS quantity_out
FROM c
