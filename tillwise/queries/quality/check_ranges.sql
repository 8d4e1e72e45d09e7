SELECT row_id, rule, value AS raw_value
FROM $intake_cells
JOIN (VALUES
    ('quantity', 'quantity_gt_0', 1),
    ('unit_price', 'unit_price_gte_0', 0),
    ('unit_cost', 'unit_cost_gte_0', 0),
    ('discount_applied', 'discount_gte_0', 0)
) ranges(column_name, rule, lowest) USING (column_name)
ANTI JOIN $check_domains USING (table_name, row_id, column_name)
WHERE try_cast(value AS DECIMAL(18, 2)) < lowest
