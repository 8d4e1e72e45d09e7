WITH gone_customers AS (SELECT id FROM shop_customers SEMI JOIN delete_requests ON customer_id = id),
gone_products AS (SELECT id FROM shop_products SEMI JOIN delete_requests ON product_id = id),
named_orders AS (SELECT id FROM shop_orders SEMI JOIN delete_requests ON order_id = id),
gone_orders AS (FROM named_orders UNION SELECT id FROM shop_orders WHERE customer_id IN (FROM gone_customers))
SELECT 'shop_customers' AS table_name, id, 'requested' AS cause FROM gone_customers
UNION ALL
SELECT 'shop_products', id, 'requested' FROM gone_products
UNION ALL
SELECT 'shop_orders', id, if(id IN (FROM named_orders), 'requested', 'cascade') FROM gone_orders
UNION ALL
SELECT 'shop_order_items', id, 'cascade'
FROM shop_order_items
WHERE order_id IN (FROM gone_orders) OR product_id IN (FROM gone_products)
