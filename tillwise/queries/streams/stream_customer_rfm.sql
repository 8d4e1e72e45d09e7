SELECT customer_id,
       max(sale_day) AS last_sale_day,
       (max(max(sale_day)) OVER () - max(sale_day))::INT AS recency,
       count(DISTINCT order_id) AS frequency,
       sum(revenue) AS monetary
FROM $feed_lines
WHERE customer_id IS NOT NULL AND sale_day IS NOT NULL AND revenue IS NOT NULL
GROUP BY customer_id
