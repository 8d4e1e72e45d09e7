WITH totals AS (SELECT state, week_end, sum(revenue) AS revenue FROM $sales_by_week GROUP BY ALL),
weeks AS (
    SELECT state,
           unnest((SELECT generate_series(min(week_end), max(week_end), INTERVAL 7 DAY) FROM totals))::DATE AS week_end
    FROM (SELECT DISTINCT state FROM totals)
),
history AS (
    SELECT state, row_number() OVER (PARTITION BY state ORDER BY week_end) - 1 AS x, coalesce(revenue, 0)::DOUBLE AS y
    FROM weeks
    LEFT JOIN totals USING (state, week_end)
),
points AS (
    SELECT {'state': origin.state, 'x': origin.x, 'y': origin.y} AS series, past.x, past.y
    FROM history origin
    JOIN history past ON past.state = origin.state AND past.x <= origin.x
    WHERE origin.x + 8 <= (SELECT max(x) FROM history)
)
SELECT actual.state, (predicted.x - n + 1)::INT AS horizon, count(*)::INT AS origins,
       avg(abs(greatest(fitted, 0) - actual.y)) AS cubic_error, avg(abs(series.y - actual.y)) AS naive_error
FROM $cubic_values predicted
JOIN history actual ON actual.state = series.state AND actual.x = predicted.x
WHERE predicted.x >= n
GROUP BY ALL
