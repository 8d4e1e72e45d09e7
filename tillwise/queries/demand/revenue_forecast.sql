WITH points AS (SELECT 0 AS series, week_index AS x, revenue::DOUBLE AS y, week_end FROM $weekly_revenue)
SELECT (SELECT min(week_end) FROM points) + (7 * x)::INT AS week_end,
       if(x < n, 'Real', 'Previsto') AS kind,
       if(x < n, x, NULL)::INT AS week_index,
       if(x < n, y, greatest(fitted, 0)) AS revenue,
       if(x < n, fitted, greatest(fitted, 0)) AS trend
FROM $cubic_values
LEFT JOIN points USING (series, x)
