SELECT coalesce(sum(s.revenue), 0) AS revenue,
       coalesce(sum(s.profit), 0) AS profit,
       CASE WHEN sum(s.revenue) > 0 THEN sum(s.profit)::DOUBLE / sum(s.revenue)::DOUBLE * 100 ELSE 0 END AS margin_pct,
       count(DISTINCT order_id) AS orders,
       sum(s.revenue)::DOUBLE / count(DISTINCT order_id) AS average_order_value,
       count(*) AS line_count
FROM $sales s
