-- every rule each map document breaks
WITH m AS @map_entries@,
docs AS (SELECT DISTINCT doc_id, valid_json, is_object FROM m),
n AS (SELECT doc_id, count(entry) AS entries FROM m GROUP BY ALL)
SELECT doc_id, 'valid_json' AS rule, NULL::BIGINT AS entry, NULL::VARCHAR AS key FROM docs WHERE NOT valid_json
UNION ALL SELECT doc_id, 'object', NULL, NULL FROM docs WHERE valid_json AND NOT is_object
UNION ALL SELECT doc_id, 'non_empty', NULL, NULL FROM docs JOIN n USING (doc_id) WHERE is_object AND entries = 0
UNION ALL SELECT doc_id, 'key_non_empty', entry, key FROM m WHERE is_object AND entry IS NOT NULL AND key = ''
UNION ALL SELECT doc_id, 'value_string', entry, key FROM m WHERE is_object AND entry IS NOT NULL AND NOT is_string
UNION ALL SELECT doc_id, 'value_non_empty', entry, key FROM m WHERE is_object AND entry IS NOT NULL AND is_string AND value = ''
