WITH sales AS $sales,
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
               AS snapshot_month
    FROM sales
),
buyers AS (
    SELECT snapshot_month, customer_id,
           max(max(order_date)) OVER (PARTITION BY snapshot_month) - max(order_date) AS recency,
           count(DISTINCT order_id) AS frequency,
           sum(revenue) AS monetary
    FROM months
    JOIN sales ON order_date <= last_day(snapshot_month)
    GROUP BY snapshot_month, customer_id
),
segmented AS (
    SELECT snapshot_month, customer_id,
           CASE WHEN (rank() OVER (PARTITION BY snapshot_month ORDER BY monetary) - 1) * 100
                     > (count(*) OVER (PARTITION BY snapshot_month) - 1) * 95 THEN 'VIP'
                WHEN frequency > 1 AND recency <= 30 THEN 'Leal'
                WHEN recency <= 30 THEN 'Novo'
                WHEN recency > 90 THEN 'Risco/Churn'
                ELSE 'Comum' END AS to_segment
    FROM buyers
)
SELECT snapshot_month, from_segment, to_segment, count(*) AS customers
FROM (SELECT *, lag(to_segment) OVER (PARTITION BY customer_id ORDER BY snapshot_month) AS from_segment FROM segmented)
GROUP BY ALL
