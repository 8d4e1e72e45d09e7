WITH named AS (
    SELECT 'shop_customers' AS table_name, id FROM shop_customers SEMI JOIN delete_requests ON customer_id = id
    UNION ALL
    SELECT 'shop_products', id FROM shop_products SEMI JOIN delete_requests ON product_id = id
    UNION ALL
    SELECT 'shop_orders', id FROM shop_orders SEMI JOIN delete_requests ON order_id = id
),
lines AS (
    SELECT o.customer_id, i.product_id, i.order_id, s.revenue
    FROM shop_order_items i
    LEFT JOIN shop_orders o ON o.id = i.order_id
    LEFT JOIN $sales s ON s.item_id = i.id
),
losses AS (
    SELECT 'shop_customers' AS table_name, customer_id AS id, 0 AS orders, 1 AS order_lines, revenue FROM lines
    UNION ALL
    SELECT 'shop_products', product_id, 0, 1, revenue FROM lines
    UNION ALL
    SELECT 'shop_orders', order_id, 0, 1, revenue FROM lines
    UNION ALL
    SELECT 'shop_customers', customer_id, 1, 0, NULL FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', id, 1, 0, NULL FROM shop_orders
)
SELECT table_name, id, coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(order_lines), 0)::BIGINT AS order_lines,
       coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS revenue
FROM named
LEFT JOIN losses USING (table_name, id)
GROUP BY ALL
