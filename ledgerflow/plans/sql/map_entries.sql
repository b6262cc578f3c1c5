-- every map document with its parse: validity, kind of top-level value, and its entries in order
WITH d AS (
  SELECT doc_id, path, received_at, body, json_valid(body) AS valid_json,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM account_map_docs
), e AS (
  SELECT doc_id, unnest(json_keys(body)) AS key, unnest(json_extract(body, '$.*')) AS val,
         unnest(generate_series(0, len(json_keys(body)) - 1)) AS entry
  FROM d WHERE is_object
)
SELECT d.doc_id, d.path, d.received_at, d.valid_json, d.is_object, e.entry, e.key,
       json_type(e.val) = 'VARCHAR' AS is_string, e.val ->> '$' AS value
FROM d LEFT JOIN e USING (doc_id)
