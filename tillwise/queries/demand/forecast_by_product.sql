WITH totals AS (SELECT product_id AS series, week_end, sum(revenue) AS revenue FROM $sales_by_week GROUP BY ALL),
weeks AS (
    SELECT series,
           unnest(generate_series(min(week_end), (SELECT max(week_end) FROM totals), INTERVAL 7 DAY))::DATE AS week_end
    FROM totals
    GROUP BY series
),
points AS (
    SELECT series, row_number() OVER (PARTITION BY series ORDER BY week_end) - 1 AS x, coalesce(revenue, 0)::DOUBLE AS y
    FROM weeks
    LEFT JOIN totals USING (series, week_end)
)
SELECT series AS product_id,
       (SELECT max(week_end) FROM totals) + (7 * (x - n + 1))::INT AS week_end,
       n::INT AS history_weeks,
       greatest(fitted, 0) AS forecast
FROM $cubic_values
WHERE x >= n
