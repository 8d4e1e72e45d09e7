SELECT id AS product_id, name AS product_name, category, lifecycle, row_number() OVER (ORDER BY name, id) AS place
FROM shop_products
WHERE lifecycle = 'Viral'
