SELECT sale_day, sum(revenue) AS revenue, count(*) AS line_count
FROM $feed_lines
WHERE sale_day IS NOT NULL AND revenue IS NOT NULL
GROUP BY sale_day
