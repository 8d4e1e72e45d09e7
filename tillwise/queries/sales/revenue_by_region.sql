SELECT *, (row_number() OVER (ORDER BY revenue DESC, region))::INT AS place
FROM (SELECT region, sum(revenue) AS revenue FROM $sales WHERE region IS NOT NULL GROUP BY region)
