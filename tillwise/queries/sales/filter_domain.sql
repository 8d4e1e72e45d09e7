WITH sales AS $sales
SELECT region,
       (row_number() OVER (ORDER BY region))::INT AS place,
       (SELECT min(order_date) FROM sales) AS first_date,
       (SELECT max(order_date) FROM sales) AS last_date
FROM (SELECT DISTINCT region FROM sales WHERE region IS NOT NULL)
