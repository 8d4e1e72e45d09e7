WITH stored_customers AS (FROM shop_customers),
stored_products AS (FROM shop_products),
stored_orders AS (FROM shop_orders),
stored_lines AS (FROM shop_order_items),
removed AS (SELECT '' AS table_name, 0 AS id WHERE false)
SELECT table_name, row_id, coalesce(rejection, 'appended') AS outcome, id, order_id
FROM $delivery_outcomes
