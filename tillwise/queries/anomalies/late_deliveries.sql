SELECT id AS order_id, customer_id, order_date, delivery_date, status,
       (delivery_date - order_date)::INT AS delivery_days
FROM shop_orders
WHERE delivery_date - order_date > 20
