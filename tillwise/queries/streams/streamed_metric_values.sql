-- The metrics table as the stream keeps it, without the expiry, which follows the clock.
WITH counted_sales AS (
    SELECT f.*, sale_day AS order_date, p.name AS product_name, c.region AS stored_region
    FROM $feed_lines f
    LEFT JOIN shop_products p ON p.id = product_id
    LEFT JOIN shop_customers c ON c.id = customer_id
    WHERE sale_day IS NOT NULL AND revenue IS NOT NULL
)
SELECT * FROM $metric_values
UNION ALL
SELECT 'clientes_ativos', sale_day::VARCHAR, count(DISTINCT customer_id) FROM counted_sales GROUP BY sale_day
