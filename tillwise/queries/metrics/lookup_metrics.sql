WITH days AS (SELECT DATE '2023-01-01' + unnest(range(DATE '2025-06-20' - DATE '2023-01-01'))::INT AS metric_day),
asked AS (SELECT unnest(['faturamento', 'pedidos_count', 'clientes_ativos']) AS metric, metric_day FROM days),
requests AS (SELECT unnest(['2025-06-19 22:59:59+00', '2025-06-19 23:00:00+00'])::TIMESTAMPTZ AS read_at, * FROM asked)
SELECT r.*, coalesce(m.metric_value, 0) AS metric_value, m.metric IS NOT NULL AS found
FROM requests r
LEFT JOIN $publish_metrics m
    ON m.metric = r.metric AND m.metric_key = r.metric_day::VARCHAR AND m.expires_at > r.read_at
