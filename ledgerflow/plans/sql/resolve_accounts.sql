-- every leg row with the account of its portfolio, null when unmapped
WITH m AS @json_account_map_scan@
SELECT l.source_file, l.leg_order, l.received_at, l.transfer_id, l.product_id, l.portfolio, l.side, l.quantity, m.account
FROM transfer_legs l LEFT JOIN m ON m.portfolio = l.portfolio
