-- unbroken periods in which a portfolio belonged to one account
WITH m AS (SELECT portfolio, received_at, (list(account ORDER BY doc_id DESC, entry DESC))[1] AS account
           FROM @valid_map_entries@ GROUP BY ALL),
c AS (SELECT *, lag(account) OVER (PARTITION BY portfolio ORDER BY received_at) AS held FROM m)
SELECT portfolio, account, received_at AS valid_from, lead(received_at) OVER (PARTITION BY portfolio ORDER BY received_at) AS valid_to
FROM c WHERE account IS DISTINCT FROM held
