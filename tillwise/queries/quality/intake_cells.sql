-- Every value of the delivery as a row of its own, nulls included.
SELECT 'intake_customers' AS table_name, *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM intake_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'intake_products', *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM intake_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'intake_orders', *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM intake_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'intake_order_items', *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM intake_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
