-- per document: validity, entries, distinct keys, entries overridden later
WITH m AS @map_entries@,
bad AS (SELECT DISTINCT doc_id FROM @validate_account_map@),
e AS (SELECT *, row_number() OVER (PARTITION BY portfolio ORDER BY received_at DESC, doc_id DESC, entry DESC) AS rn
      FROM @valid_map_entries@),
o AS (SELECT doc_id, count(*) FILTER (WHERE rn > 1) AS overridden FROM e GROUP BY ALL)
SELECT doc_id, doc_id NOT IN (SELECT doc_id FROM bad) AS valid,
       CASE WHEN any_value(is_object) THEN count(entry) END AS entries,
       CASE WHEN any_value(is_object) THEN count(DISTINCT key) END AS distinct_keys,
       coalesce(any_value(o.overridden), 0) AS overridden
FROM m LEFT JOIN o USING (doc_id) GROUP BY doc_id
