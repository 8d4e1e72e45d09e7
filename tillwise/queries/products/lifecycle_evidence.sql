WITH sold AS (
    SELECT product_name, (order_date - DATE '0001-01-01') // 7 AS week, sum(quantity) AS units FROM $sales GROUP BY ALL
),
weeks AS (
    SELECT product_name, unnest(generate_series(min(week), (SELECT max(week) FROM sold))) AS week
    FROM sold
    GROUP BY product_name
),
trends AS (
    SELECT product_name, regr_slope(coalesce(units, 0), week) AS slope
    FROM weeks
    LEFT JOIN sold USING (product_name, week)
    GROUP BY product_name
    HAVING count(*) >= 5
),
limits (reason, threshold, by_units) AS (
    VALUES ('Alto volume', 1000, true), ('Volume consistente', 500, true),
           ('Baixo volume', 100, true), ('Vendas em declínio', 100, true),
           ('Alto faturamento', 50000, false), ('Faturamento estável', 20000, false)
)
SELECT product_id, lifecycle, reason,
       (CASE by_units WHEN true THEN units WHEN false THEN price_sum END)::DECIMAL(38, 2) AS observed,
       threshold::DECIMAL(38, 2) AS threshold,
       slope,
       CASE reason WHEN 'Tendência crescente' THEN slope > 1e-9 WHEN 'Vendas em declínio' THEN slope < -1e-9 END AS supported
FROM $lifecycle_reasons
LEFT JOIN limits USING (reason)
LEFT JOIN trends USING (product_name)
