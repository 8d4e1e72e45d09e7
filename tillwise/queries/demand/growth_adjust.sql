SELECT order_date, revenue,
       pow(1.12, (order_date - make_date(year(min(order_date) OVER ()), 1, 1)) / 365.25) AS growth_factor,
       revenue::DOUBLE / growth_factor AS adjusted_revenue
FROM $daily_revenue
