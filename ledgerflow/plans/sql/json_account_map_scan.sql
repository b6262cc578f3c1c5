-- the effective map: the account of each portfolio's last valid entry
SELECT portfolio, account FROM @account_map_upsert@
