SELECT date_trunc('month', order_date)::DATE AS order_month, category, stored_region AS region, state, channel,
       sum(revenue) AS revenue, sum(profit) AS gross_profit
FROM $joined_lines
GROUP BY ALL
