WITH stored_customers AS (FROM shop_customers LIMIT 0),
stored_products AS (FROM shop_products LIMIT 0),
stored_orders AS (FROM shop_orders LIMIT 0),
stored_lines AS (FROM shop_order_items LIMIT 0),
removed AS (SELECT '' AS table_name, 0 AS id WHERE false)
SELECT table_name, row_id, coalesce(rejection, 'loaded') AS outcome, id, order_id
FROM $delivery_outcomes
