WITH buyers AS (
    SELECT segment, min(order_date) AS first_day, max(order_date) + 91 AS churn_day,
           max(max(order_date)) OVER () AS last_day
    FROM $sales
    GROUP BY customer_id, segment
),
steps AS (
    SELECT segment, (least(churn_day, last_day) - first_day)::INT AS tenure_days,
           count(*) FILTER (churn_day <= last_day) AS churned, count(*) FILTER (churn_day > last_day) AS censored
    FROM buyers
    GROUP BY ALL
),
risks AS (
    SELECT segment, tenure_days,
           (sum(churned + censored) OVER (PARTITION BY segment ORDER BY tenure_days DESC))::BIGINT AS at_risk,
           churned, censored
    FROM steps
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY tenure_days) AS survival FROM risks
