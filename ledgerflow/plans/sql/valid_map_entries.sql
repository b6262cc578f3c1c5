-- entries of documents that break no rule
WITH m AS @map_entries@, v AS (SELECT DISTINCT doc_id FROM @validate_account_map@)
SELECT doc_id, received_at, entry, key AS portfolio, value AS account
FROM m WHERE is_object AND entry IS NOT NULL AND doc_id NOT IN (SELECT doc_id FROM v)
