SELECT item_id, order_id, product_id, anomaly_type, observed, threshold
FROM $explained_sales
WHERE quantity >= 20 OR unit_price <= 2 OR delivery_date - order_date > 20
