WITH totals AS (
    SELECT order_id AS id, sum(unit_price::DECIMAL(38, 2) * quantity) AS revenue FROM shop_order_items GROUP BY ALL
),
described AS (
    SELECT *, if(status IN ('Completed', 'Returned') AND delivery_date >= order_date, delivery_date - order_date, NULL) AS wait
    FROM shop_orders
    LEFT JOIN totals USING (id)
    LEFT JOIN $customer_regions USING (customer_id)
)
SELECT date_trunc('month', order_date)::DATE AS order_month, region, channel,
       count(*) AS orders,
       count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(*) FILTER (status = 'Returned') AS returned,
       coalesce(sum(revenue) FILTER (status IN ('Cancelled', 'Returned')), 0) AS lost_revenue,
       count(*) FILTER (wait > 20) AS late_orders,
       quantile_cont(wait::DOUBLE, 0.5) AS median_days,
       quantile_cont(wait::DOUBLE, 0.95) AS p95_days
FROM described
GROUP BY ALL
