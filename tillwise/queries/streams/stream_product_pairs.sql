WITH members AS (SELECT DISTINCT order_id, name FROM order_line_feed JOIN shop_products ON id = product_id)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS orders
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.name < b.name
GROUP BY ALL
