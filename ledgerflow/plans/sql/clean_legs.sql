-- legs without white space at the ends of their fields, ids, products and sides in upper case
SELECT source_file, leg_order, received_at,
       translate(trim(transfer_id, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS transfer_id,
       translate(trim(product_id, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id,
       CASE WHEN portfolio IN (SELECT portfolio FROM @json_account_map_scan@) THEN portfolio ELSE trim(portfolio, e' \t\r\n') END AS portfolio,
       translate(trim(side, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS side,
       trim(quantity, e' \t\r\n') AS quantity
FROM main.transfer_legs
