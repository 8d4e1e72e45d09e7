WITH removed AS MATERIALIZED $cascade_delete
SELECT DISTINCT * REPLACE (changed_at::TIMESTAMPTZ AS changed_at),
       CASE WHEN order_id IN (SELECT id FROM removed WHERE table_name = 'shop_orders') THEN 'order_removed'
            WHEN customer_id IN (SELECT id FROM removed WHERE table_name = 'shop_customers') THEN 'customer_removed'
       END AS reason
FROM order_updates
WHERE reason IS NOT NULL
