-- transfers whose legs name two or more products, null counting as one
SELECT transfer_id,
       list_sort(list_distinct(list(product_id) FILTER (WHERE product_id IS NOT NULL))) AS products,
       bool_or(product_id IS NULL) AS has_null,
       count(*) AS legs
FROM transfer_legs
WHERE transfer_id IS NOT NULL
GROUP BY transfer_id
HAVING count(DISTINCT product_id) + CAST(bool_or(product_id IS NULL) AS INTEGER) >= 2
