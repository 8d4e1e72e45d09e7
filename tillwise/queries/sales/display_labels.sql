SELECT 'shop_customers' AS table_name, id, name || ' (' || segment || ')' AS label FROM shop_customers
UNION ALL
SELECT 'shop_products', id, name || ' - ' || brand FROM shop_products
UNION ALL
SELECT 'shop_orders', id, 'Order ' || id || ' - ' || status FROM shop_orders
UNION ALL
SELECT 'shop_order_items', i.id, 'Order ' || i.order_id || ' - ' || p.name
FROM shop_order_items i
JOIN shop_products p ON p.id = i.product_id
