SELECT order_date,
       sum(s.revenue) AS revenue,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS active_customers,
       sum(s.revenue)::DOUBLE / count(DISTINCT order_id) AS average_order_value
FROM $sales s
GROUP BY order_date
