WITH buyers AS (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INT AS recency,
           count(DISTINCT order_id) AS frequency,
           sum(revenue) AS monetary
    FROM $sales
    GROUP BY customer_id
)
-- A value is above the interpolated 95th percentile exactly if more than 95% of the others are below it.
SELECT *,
       CASE WHEN (rank() OVER (ORDER BY monetary) - 1) * 100 > (count(*) OVER () - 1) * 95 THEN 'VIP'
            WHEN frequency > 1 AND recency <= 30 THEN 'Leal'
            WHEN recency <= 30 THEN 'Novo'
            WHEN recency > 90 THEN 'Risco/Churn'
            ELSE 'Comum' END AS segment
FROM buyers
