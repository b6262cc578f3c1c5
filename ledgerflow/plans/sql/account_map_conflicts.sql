-- portfolios mapped to two or more distinct accounts, with the winner
WITH e AS @valid_map_entries@, w AS @account_map_upsert@
SELECT e.portfolio, list_sort(list_distinct(list(e.account))) AS accounts, count(*) AS entries, any_value(w.account) AS winner
FROM e JOIN w USING (portfolio)
GROUP BY e.portfolio HAVING count(DISTINCT e.account) >= 2
