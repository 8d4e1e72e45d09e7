WITH counted_sales AS $sales
SELECT *, TIMESTAMPTZ '2025-06-19 23:00:00+00' AS expires_at
FROM (FROM $metric_values UNION ALL SELECT 'clientes_ativos', as_of::VARCHAR, active_customers FROM $active_customers)
