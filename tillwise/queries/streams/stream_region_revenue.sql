SELECT region, sum(revenue) AS revenue
FROM $feed_lines
JOIN shop_customers ON id = customer_id
WHERE region <> '' AND revenue IS NOT NULL
GROUP BY region
