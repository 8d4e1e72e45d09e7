-- A fresh build from the merged orders, without the lines that the delete requests take along.
WITH merged AS $merge_order_updates,
removed AS MATERIALIZED (WITH shop_orders AS (FROM merged) FROM $cascade_delete WHERE table_name = 'shop_order_items'),
remaining AS (FROM shop_order_items ANTI JOIN removed USING (id))
SELECT metric, metric_key, metric_value
FROM (WITH shop_orders AS (FROM merged), shop_order_items AS (FROM remaining) FROM $publish_metrics)
