WITH members AS (SELECT DISTINCT order_id, product_name FROM $sales)
SELECT a.product_name AS name_a, b.product_name AS name_b, count(*) AS orders
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY ALL
