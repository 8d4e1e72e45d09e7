WITH counted_sales AS (
    FROM $sales
    ANTI JOIN (SELECT customer_id FROM delete_requests) USING (customer_id)
    ANTI JOIN (SELECT order_id FROM delete_requests) USING (order_id)
    ANTI JOIN (SELECT product_id FROM delete_requests) USING (product_id)
),
second_run AS (
    FROM $metric_values
    UNION ALL
    SELECT 'clientes_ativos', '2025-06-19', count(DISTINCT customer_id)
    FROM counted_sales
    WHERE order_date = '2025-06-19'
)
SELECT *, TIMESTAMPTZ '2025-06-20 11:00:00+00' AS expires_at FROM second_run
UNION ALL
SELECT * FROM $publish_metrics ANTI JOIN second_run USING (metric, metric_key) WHERE metric <> 'top_produtos'
