SELECT period, date_trunc(period, sale_day)::DATE AS period_start,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, unnest(['week', 'month']) AS period FROM $feed_lines)
WHERE sale_day IS NOT NULL
GROUP BY ALL
