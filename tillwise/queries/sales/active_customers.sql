SELECT DATE '2025-06-18' AS as_of, count(DISTINCT customer_id) AS active_customers
FROM $sales
WHERE order_date = DATE '2025-06-18'
