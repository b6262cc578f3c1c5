-- per portfolio, the last entry among valid documents by (received_at, doc_id, position)
SELECT portfolio, account, doc_id, received_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio ORDER BY received_at DESC, doc_id DESC, entry DESC) AS rn
  FROM @valid_map_entries@
) WHERE rn = 1
