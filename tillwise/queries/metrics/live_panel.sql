WITH best AS (SELECT product_name FROM $top_products WHERE place = 1)
SELECT DATE '2025-06-18' AS as_of,
       coalesce(sum(s.revenue), 0) AS revenue,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS active_customers,
       nullif(sum(s.revenue), 0)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       (FROM best) AS top_product,
       left((FROM best), 20) || '...' AS top_product_label
FROM $sales s
WHERE order_date = DATE '2025-06-18'
