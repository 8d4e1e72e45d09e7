SELECT table_name, row_id, column_name, min(row_id) OVER (PARTITION BY table_name, column_name, value) AS first_row_id
FROM $intake_cells
WHERE value IS NOT NULL AND column_name IN ('id', 'email', 'order_ref') AND table_name <> 'intake_order_items'
QUALIFY first_row_id < row_id
