WITH merged AS $merge_order_updates
SELECT order_date, revenue, orders
FROM (WITH shop_orders AS (FROM merged) FROM $daily_metrics)
