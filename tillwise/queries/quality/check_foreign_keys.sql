SELECT 'intake_orders' AS table_name, row_id, 'customer_id' AS column_name
FROM intake_orders
ANTI JOIN (SELECT id FROM intake_customers UNION SELECT id FROM shop_customers) ON id = customer_id
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'intake_order_items', row_id, 'product_id'
FROM intake_order_items
ANTI JOIN (SELECT id FROM intake_products UNION SELECT id FROM shop_products) ON id = product_id
WHERE product_id IS NOT NULL
UNION ALL
SELECT 'intake_order_items', row_id, 'order_ref'
FROM intake_order_items
ANTI JOIN intake_orders USING (order_ref)
WHERE order_ref IS NOT NULL
