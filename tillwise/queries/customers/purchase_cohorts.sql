SELECT *, date_diff('month', cohort, date_trunc('month', order_date))::INT AS period_number
FROM (
    SELECT DISTINCT order_id, customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM $sales
)
