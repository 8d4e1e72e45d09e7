WITH counts AS (
    SELECT cohort, period_number, count(DISTINCT customer_id) AS customers FROM $purchase_cohorts GROUP BY ALL
)
SELECT c.*, origin.customers AS cohort_size, c.customers / origin.customers AS retention
FROM counts c
JOIN counts origin ON origin.cohort = c.cohort AND origin.period_number = 0
