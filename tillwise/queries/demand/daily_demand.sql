WITH counts AS (SELECT order_date, count(*) AS orders FROM shop_orders GROUP BY order_date)
SELECT order_date, coalesce(orders, 0) AS orders, event_id, kind
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM counts)
LEFT JOIN counts USING (order_date)
LEFT JOIN market_events ON start_date <= order_date AND order_date < end_date
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY start_date, event_id) = 1
