SELECT table_name, row_id FROM $check_required
UNION SELECT table_name, row_id FROM $check_domains
UNION SELECT 'intake_order_items', row_id FROM $check_ranges
UNION SELECT table_name, row_id FROM $check_unique
