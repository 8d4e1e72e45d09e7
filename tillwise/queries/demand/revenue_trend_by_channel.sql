WITH totals AS (SELECT channel AS series, week_end, sum(revenue) AS revenue FROM $sales_by_week GROUP BY ALL),
weeks AS (
    SELECT series, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM totals
    GROUP BY series
),
points AS (
    SELECT series, week_end, row_number() OVER (PARTITION BY series ORDER BY week_end) - 1 AS x,
           coalesce(revenue, 0)::DOUBLE AS y
    FROM weeks
    LEFT JOIN totals USING (series, week_end)
)
SELECT series AS channel, week_end, x::INT AS week_index, y AS revenue, fitted AS trend
FROM $cubic_values
JOIN points USING (series, x)
