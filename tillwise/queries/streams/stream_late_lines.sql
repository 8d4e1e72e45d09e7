SELECT sale_day,
       count(*) FILTER (NOT late) AS on_time_lines,
       coalesce(sum(revenue) FILTER (NOT late), 0) AS on_time_revenue,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(revenue) FILTER (late), 0) AS late_revenue
FROM (SELECT *, epoch_us(published_at) - epoch_us(sold_at) > 86400000000 AS late FROM $feed_lines)
WHERE sale_day IS NOT NULL AND revenue IS NOT NULL
GROUP BY sale_day
