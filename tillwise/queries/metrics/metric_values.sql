-- The metrics of counted_sales, apart from active customers.
SELECT 'faturamento' AS metric, order_date::VARCHAR AS metric_key, sum(revenue) AS metric_value
FROM counted_sales
GROUP BY order_date
UNION ALL
SELECT 'pedidos_count', order_date::VARCHAR, count(DISTINCT order_id) FROM counted_sales GROUP BY order_date
UNION ALL
SELECT 'top_produtos', product_name, sum(quantity)::BIGINT
FROM counted_sales
WHERE product_name IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'vendas_regiao', stored_region, sum(revenue) FROM counted_sales WHERE stored_region <> '' GROUP BY ALL
