SELECT name AS product_name,
       (row_number() OVER (ORDER BY sum(quantity) DESC, name DESC))::INT AS place,
       sum(quantity)::BIGINT AS units
FROM $feed_lines
JOIN shop_products ON id = product_id
WHERE quantity IS NOT NULL
GROUP BY name
QUALIFY place <= 100
