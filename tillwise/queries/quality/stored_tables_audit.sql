WITH verdicts(rule, table_name, id, broken) AS (
    SELECT 'unlisted_segment', 'shop_customers', id, segment NOT IN ('Gold', 'Silver', 'Bronze') FROM shop_customers
    UNION ALL
    SELECT 'unknown_state', 'shop_customers', id, state NOT IN (SELECT state FROM $state_regions) FROM shop_customers
    UNION ALL
    SELECT 'unlisted_lifecycle', 'shop_products', id, lifecycle NOT IN ('Stable', 'Viral', 'Obsolete')
    FROM shop_products
    UNION ALL
    SELECT 'unlisted_status', 'shop_orders', id, status NOT IN ('Completed', 'Pending', 'Cancelled', 'Returned')
    FROM shop_orders
    UNION ALL
    SELECT 'unlisted_channel', 'shop_orders', id, channel NOT IN ('Online', 'Store', 'Phone', 'App') FROM shop_orders
    UNION ALL
    SELECT 'missing_customer', 'shop_orders', id, customer_id NOT IN (SELECT id FROM shop_customers) FROM shop_orders
    UNION ALL
    SELECT 'no_lines', 'shop_orders', id, id NOT IN (SELECT order_id FROM shop_order_items) FROM shop_orders
    UNION ALL
    SELECT 'missing_order', 'shop_order_items', id, order_id NOT IN (SELECT id FROM shop_orders) FROM shop_order_items
    UNION ALL
    SELECT 'missing_product', 'shop_order_items', id, product_id NOT IN (SELECT id FROM shop_products)
    FROM shop_order_items
)
SELECT rule, table_name, count(id) AS checked, count(id) FILTER (broken) AS violations,
       violations / nullif(checked, 0) AS share, min(id) FILTER (broken) AS first_id
FROM (VALUES
    ('shop_customers', 'unlisted_segment'), ('shop_customers', 'unknown_state'),
    ('shop_products', 'unlisted_lifecycle'),
    ('shop_orders', 'unlisted_status'), ('shop_orders', 'unlisted_channel'), ('shop_orders', 'missing_customer'),
    ('shop_orders', 'no_lines'), ('shop_order_items', 'missing_order'), ('shop_order_items', 'missing_product')
) rules(table_name, rule)
LEFT JOIN verdicts USING (table_name, rule)
GROUP BY rule, table_name
