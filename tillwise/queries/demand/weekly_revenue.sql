WITH totals AS (SELECT week_end, sum(revenue) AS revenue FROM $sales_by_week GROUP BY week_end),
weeks AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM totals)
SELECT week_end, (row_number() OVER (ORDER BY week_end) - 1)::INT AS week_index, coalesce(revenue, 0) AS revenue
FROM weeks
LEFT JOIN totals USING (week_end)
