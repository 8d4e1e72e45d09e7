SELECT table_name, row_id, column_name
FROM $intake_cells
WHERE value IS NULL AND column_name NOT IN ('lifecycle', 'discount_applied')
