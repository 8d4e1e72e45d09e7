WITH cells(table_name, id, texts, amount, latest) AS (
    SELECT 'shop_customers', id, [name, email, segment, city, state, region], 0, created_at FROM shop_customers
    UNION ALL
    SELECT 'shop_products', id, [name, category, brand, lifecycle], cost + suggested_price, NULL FROM shop_products
    UNION ALL
    SELECT 'shop_orders', id, [status, channel], 0, greatest(order_date, delivery_date) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', id, [], unit_price + unit_cost + discount_applied, NULL FROM shop_order_items
)
SELECT unnest(['csv', 'json']) AS file_format, table_name, count(id) AS row_count,
       coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_cells,
       coalesce(sum(len([text FOR text IN texts IF text = ''])), 0)::BIGINT AS empty_cells,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length,
       coalesce(sum(amount), 0) AS money_total,
       max(latest) AS last_date
FROM (VALUES ('shop_customers'), ('shop_products'), ('shop_orders'), ('shop_order_items')) stored(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
