SELECT o.id AS order_id, 'order_before_signup' AS rule, (created_at - order_date)::INT AS days_early
FROM shop_orders o
JOIN shop_customers c ON c.id = o.customer_id
WHERE order_date < created_at
UNION ALL
SELECT id, 'delivery_before_order', (order_date - delivery_date)::INT FROM shop_orders WHERE delivery_date < order_date
