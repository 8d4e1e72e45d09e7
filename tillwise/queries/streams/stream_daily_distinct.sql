SELECT sale_day, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
FROM $feed_lines
WHERE sale_day IS NOT NULL
GROUP BY sale_day
