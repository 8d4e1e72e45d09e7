WITH totals AS $daily_revenue,
days AS (
    SELECT order_date, coalesce(revenue, 0)::DOUBLE AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
        FROM totals
    )
    LEFT JOIN totals USING (order_date)
),
means AS (
    SELECT event_id, kind, count(order_date)::INT AS event_days, avg(revenue) AS event_mean
    FROM market_events
    LEFT JOIN days ON start_date <= order_date AND order_date < end_date
    GROUP BY event_id, kind
),
baseline AS (
    SELECT avg(revenue) FROM days ANTI JOIN market_events ON start_date <= order_date AND order_date < end_date
)
SELECT *, (FROM baseline) AS baseline_mean, event_mean / nullif((FROM baseline), 0) AS lift
FROM means
