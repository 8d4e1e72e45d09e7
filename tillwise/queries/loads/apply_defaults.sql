SELECT 'intake_products' AS table_name, row_id,
       coalesce(lifecycle, 'Stable') AS filled_value, lifecycle IS NULL AS defaulted
FROM intake_products
UNION ALL
SELECT 'intake_order_items', row_id, coalesce(discount_applied, '0'), discount_applied IS NULL FROM intake_order_items
