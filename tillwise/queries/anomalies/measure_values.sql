WITH sales AS $sales
SELECT 'quantity' AS measure, quantity::DOUBLE AS value FROM sales
UNION ALL SELECT 'unit_price', unit_price::DOUBLE FROM sales
UNION ALL SELECT 'revenue', revenue::DOUBLE FROM sales
UNION ALL SELECT 'customer_revenue', sum(revenue)::DOUBLE FROM sales GROUP BY customer_id
