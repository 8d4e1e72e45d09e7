WITH merged AS $merge_order_updates,
touched AS (
    SELECT date_trunc('month', order_date)::DATE
    FROM (SELECT id, order_date FROM merged UNION ALL SELECT id, order_date FROM shop_orders)
    WHERE id IN (SELECT order_id FROM order_updates)
)
SELECT *, order_month IN (FROM touched) AS refreshed
FROM (WITH shop_orders AS (FROM merged) FROM $monthly_sales_mart)
