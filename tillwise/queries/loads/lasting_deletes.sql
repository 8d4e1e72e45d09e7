-- One pass of delete, merge and append, since the second changes nothing.
WITH removed AS MATERIALIZED $cascade_delete,
stored_customers AS (FROM shop_customers ANTI JOIN (FROM removed WHERE table_name = 'shop_customers') USING (id)),
stored_products AS (FROM shop_products ANTI JOIN (FROM removed WHERE table_name = 'shop_products') USING (id)),
stored_lines AS (FROM shop_order_items ANTI JOIN (FROM removed WHERE table_name = 'shop_order_items') USING (id)),
versions AS (
    SELECT id, customer_id, NULL::BIGINT AS last_update_id FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, update_id
    FROM order_updates
    WHERE customer_id NOT IN (SELECT id FROM removed WHERE table_name = 'shop_customers')
),
stored_orders AS (
    FROM versions
    ANTI JOIN (FROM removed WHERE table_name = 'shop_orders') USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update_id DESC NULLS LAST) = 1
)
SELECT table_name, id, 'removed' AS outcome, NULL::BIGINT AS parent_id, NULL::BIGINT AS last_update_id FROM removed
UNION ALL
SELECT 'shop_customers', id, 'kept', NULL, NULL FROM stored_customers
UNION ALL
SELECT 'shop_products', id, 'kept', NULL, NULL FROM stored_products
UNION ALL
SELECT 'shop_orders', id, if(id IN (SELECT id FROM shop_orders), 'kept', 'added'), customer_id, last_update_id
FROM stored_orders
UNION ALL
SELECT 'shop_order_items', id, 'kept', order_id, NULL FROM stored_lines
UNION ALL
SELECT replace(d.table_name, 'intake_', 'shop_'), d.id, 'added', coalesce(o.customer_id, d.order_id), NULL
FROM $delivery_outcomes d
LEFT JOIN intake_orders o ON d.table_name = 'intake_orders' AND o.row_id = d.row_id
WHERE d.rejection IS NULL
