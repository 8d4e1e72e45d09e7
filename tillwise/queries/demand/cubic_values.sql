-- For each series in points(series, x, y), whose x count from 0: its least-squares cubic up to 8 steps past its end.
WITH basis AS (
    SELECT series, n, x,
           x - (n - 1) / 2 AS p1,
           p1 * p1 - (n * n - 1) / 12 AS p2,
           p1 * (p1 * p1 - (3 * n * n - 7) / 20) AS p3
    FROM (SELECT series, count(*) AS n, unnest(range(count(*) + 8)) AS x FROM points GROUP BY series)
    WHERE n >= 5
),
coefficients AS (
    SELECT series, avg(y) AS c0, sum(y * p1) / sum(p1 * p1) AS c1, sum(y * p2) / sum(p2 * p2) AS c2,
           sum(y * p3) / sum(p3 * p3) AS c3
    FROM points
    JOIN basis USING (series, x)
    GROUP BY series
)
SELECT series, n, x, c0 + c1 * p1 + c2 * p2 + c3 * p3 AS fitted
FROM basis
JOIN coefficients USING (series)
