SELECT o.id AS order_id, customer_id, order_date,
       (row_number() OVER (PARTITION BY customer_id ORDER BY order_date, o.id))::INT AS purchase_number
FROM shop_orders o
JOIN shop_customers c ON c.id = customer_id
WHERE order_date >= created_at
QUALIFY purchase_number <= 30
