-- The fate of each delivered row, given stored_customers, stored_products, stored_orders, stored_lines and removed.
WITH invalid AS MATERIALIZED $invalid_rows,
new_customers AS (
    SELECT row_id, id,
           CASE WHEN row_id IN (SELECT row_id FROM invalid WHERE table_name = 'intake_customers') THEN 'invalid'
                WHEN id IN (SELECT id FROM stored_customers) THEN 'known'
                WHEN id IN (SELECT id FROM removed WHERE table_name = 'shop_customers') THEN 'removed'
                WHEN email IN (SELECT email FROM stored_customers) THEN 'email_taken' END AS rejection
    FROM intake_customers
),
new_products AS (
    SELECT row_id, id,
           CASE WHEN row_id IN (SELECT row_id FROM invalid WHERE table_name = 'intake_products') THEN 'invalid'
                WHEN id IN (SELECT id FROM stored_products) THEN 'known'
                WHEN id IN (SELECT id FROM removed WHERE table_name = 'shop_products') THEN 'removed' END AS rejection
    FROM intake_products
),
judged_orders AS (
    SELECT row_id, order_ref,
           CASE WHEN row_id IN (SELECT row_id FROM invalid WHERE table_name = 'intake_orders') THEN 'invalid'
                WHEN customer_id NOT IN (
                    SELECT id FROM stored_customers UNION SELECT id FROM new_customers WHERE rejection IS NULL
                ) THEN 'orphan' END AS rejection
    FROM intake_orders
),
order_ids AS (SELECT id FROM stored_orders UNION SELECT id FROM removed WHERE table_name = 'shop_orders'),
line_ids AS (SELECT id FROM stored_lines UNION SELECT id FROM removed WHERE table_name = 'shop_order_items'),
new_orders AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM order_ids)
              + row_number() OVER (PARTITION BY rejection ORDER BY row_id) AS id
    FROM judged_orders
),
judged_lines AS (
    SELECT i.row_id, o.id AS order_id,
           CASE WHEN i.row_id IN (SELECT row_id FROM invalid WHERE table_name = 'intake_order_items') THEN 'invalid'
                WHEN o.id IS NULL OR product_id NOT IN (
                    SELECT id FROM stored_products UNION SELECT id FROM new_products WHERE rejection IS NULL
                ) THEN 'orphan' END AS rejection
    FROM intake_order_items i
    LEFT JOIN new_orders o ON o.order_ref = i.order_ref AND o.rejection IS NULL
),
new_lines AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM line_ids)
              + row_number() OVER (PARTITION BY rejection ORDER BY row_id) AS id
    FROM judged_lines
)
SELECT table_name, row_id, rejection,
       if(rejection IS NULL, id, NULL) AS id, if(rejection IS NULL, order_id, NULL) AS order_id
FROM (
    SELECT 'intake_customers' AS table_name, * FROM new_customers
    UNION ALL BY NAME SELECT 'intake_products' AS table_name, * FROM new_products
    UNION ALL BY NAME SELECT 'intake_orders' AS table_name, * FROM new_orders
    UNION ALL BY NAME SELECT 'intake_order_items' AS table_name, * FROM new_lines
)
