-- records present in two or more rows, and whether all those rows are equal
SELECT source_file, leg_order, count(*) AS copies,
       count(DISTINCT (received_at, transfer_id, product_id, portfolio, side, quantity)) = 1 AS identical
FROM transfer_legs
GROUP BY source_file, leg_order
HAVING count(*) >= 2
