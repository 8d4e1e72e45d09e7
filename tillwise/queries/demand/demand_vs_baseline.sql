WITH days AS $daily_demand,
weighted AS (
    SELECT *,
           factor * pow(1.12, (order_date - min(order_date) OVER ()) / 365.25)
               * CASE kind WHEN 'viral' THEN 2 WHEN 'marketing' THEN 1.8 WHEN 'site_down' THEN 0.3
                           WHEN 'logistics_crisis' THEN 0.5 ELSE 1 END AS weight
    FROM $seasoned_days
)
SELECT order_date, orders, event_id,
       weight * sum(orders) OVER () / sum(weight) OVER () AS expected,
       (orders - expected) / sqrt(expected) AS residual
FROM weighted
