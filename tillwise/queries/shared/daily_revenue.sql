SELECT order_date, sum(revenue) AS revenue FROM $sales GROUP BY order_date
