WITH limits AS (
    SELECT max(p95) FILTER (measure = 'quantity') AS quantity_limit,
           max(p95) FILTER (measure = 'unit_price') AS price_limit,
           max(p95) FILTER (measure = 'revenue') AS revenue_limit
    FROM $quantile_thresholds
),
compared AS (SELECT *, (SELECT limits FROM limits) AS p95 FROM $sales)
SELECT * EXCLUDE (p95),
       unnest(CASE
           WHEN quantity > p95.quantity_limit
               THEN {anomaly_type: 'Compra em Excesso', observed: quantity::DOUBLE, threshold: p95.quantity_limit}
           WHEN unit_price::DOUBLE > p95.price_limit
               THEN {anomaly_type: 'Preço Anormal', observed: unit_price::DOUBLE, threshold: p95.price_limit}
           WHEN revenue::DOUBLE > p95.revenue_limit
               THEN {anomaly_type: 'Valor Total Alto', observed: revenue::DOUBLE, threshold: p95.revenue_limit}
           ELSE {anomaly_type: 'Combinação Suspeita', observed: NULL, threshold: NULL}
       END)
FROM compared
