WITH lines AS (
    SELECT 'feed' AS side, sale_day AS metric_day, order_id, customer_id, revenue
    FROM $feed_lines
    WHERE revenue IS NOT NULL
    UNION ALL
    SELECT 'stored', order_date, order_id, customer_id, revenue
    FROM $line_measures
    JOIN $completed_orders o ON o.id = order_id
),
counters AS (
    SELECT side, metric_day,
           unnest(['faturamento', 'pedidos_count', 'clientes_ativos']) AS metric,
           unnest([sum(revenue), count(DISTINCT order_id), count(DISTINCT customer_id)]) AS value
    FROM lines
    WHERE metric_day >= DATE '2024-11-01'
    GROUP BY side, metric_day
)
SELECT metric, metric_day,
       max(value) FILTER (side = 'feed') AS published,
       max(value) FILTER (side = 'stored') AS recomputed,
       coalesce(published, 0) - coalesce(recomputed, 0) AS difference
FROM counters
GROUP BY metric, metric_day
HAVING published IS DISTINCT FROM recomputed
