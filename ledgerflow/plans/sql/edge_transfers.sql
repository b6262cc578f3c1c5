-- the paired transfers with exact quantities; null and non-finite quantities count 0
SELECT product_id, acc_from, acc_to,
       CASE WHEN quantity IS NULL OR NOT isfinite(quantity) THEN 0::DECIMAL(38,18)
            ELSE CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18)) END AS q
FROM transfer_edges
