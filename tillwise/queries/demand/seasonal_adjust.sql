WITH days AS $daily_revenue
SELECT order_date, season, factor, revenue, revenue::DOUBLE / factor AS adjusted_revenue
FROM $seasoned_days
