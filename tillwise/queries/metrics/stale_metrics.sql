WITH merged AS $merge_order_updates,
before_changes AS (SELECT metric, metric_key, metric_value AS published FROM $publish_metrics),
after_changes AS (
    WITH shop_orders AS (FROM merged) SELECT metric, metric_key, metric_value AS recomputed FROM $publish_metrics
)
SELECT metric, metric_key, published, recomputed, coalesce(published, 0) - coalesce(recomputed, 0) AS difference
FROM before_changes
FULL JOIN after_changes USING (metric, metric_key)
WHERE published IS DISTINCT FROM recomputed
