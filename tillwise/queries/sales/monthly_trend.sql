SELECT strftime(order_date, '%Y-%m') AS year_month, sum(revenue) AS revenue, sum(profit) AS profit
FROM $sales
GROUP BY year_month
