-- The rows of days(order_date, ...) with their season and its factor.
WITH named AS (
    SELECT *,
           CASE WHEN strftime(order_date, '%m-%d') BETWEEN '11-20' AND '11-30' THEN 'black_friday'
                WHEN strftime(order_date, '%m-%d') BETWEEN '12-01' AND '12-07' AND isodow(order_date) = 1
                    THEN 'cyber_monday'
                WHEN strftime(order_date, '%m-%d') BETWEEN '12-10' AND '12-24' THEN 'christmas'
                WHEN strftime(order_date, '%m-%d') >= '12-25' THEN 'after_christmas'
                WHEN month(order_date) = 1 THEN 'january'
                WHEN month(order_date) = 5 THEN 'anniversary'
                ELSE 'regular' END AS season
    FROM days
)
SELECT named.*, greatest(base::DOUBLE * if(isodow(order_date) >= 6, 1.15, 1), 0.5) AS factor
FROM named
JOIN (VALUES
    ('black_friday', 3.325), ('cyber_monday', 2.75), ('christmas', 2), ('after_christmas', 0.25),
    ('january', 0.6), ('anniversary', 1.5), ('regular', 1)
) factors(season, base) USING (season)
