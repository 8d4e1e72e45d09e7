SELECT concat_ws(',',
           if(grouping(order_month) = 0, 'order_month', NULL),
           if(grouping(category) = 0, 'category', NULL),
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(state) = 0, 'state', NULL),
           if(grouping(channel) = 0, 'channel', NULL)) AS grouped_by,
       order_month, category, region, state, channel,
       sum(revenue) AS revenue, sum(profit) AS gross_profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (
    SELECT * REPLACE (stored_region AS region), date_trunc('month', order_date)::DATE AS order_month
    FROM $joined_lines
)
GROUP BY CUBE (order_month, category, region, state, channel)
HAVING count(*) > 0
