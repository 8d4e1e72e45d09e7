WITH sorted AS (
    SELECT measure, count(value) AS value_count, list(value ORDER BY value) AS ascending,
           95 * (count(value) - 1) AS hundredths
    FROM (VALUES ('quantity'), ('unit_price'), ('revenue'), ('customer_revenue')) measures(measure)
    LEFT JOIN $measure_values USING (measure)
    GROUP BY measure
),
neighbours AS (
    SELECT *, ascending[hundredths // 100 + 1] AS low, ascending[(hundredths + 99) // 100 + 1] AS high FROM sorted
)
SELECT measure, value_count, low + (high - low) * (hundredths % 100 / 100) AS p95
FROM neighbours
