SELECT item_id, order_id, sale_day,
       CASE WHEN customer_id IS NULL OR product_id IS NULL OR revenue IS NULL OR sold_at IS NULL THEN 'missing_value'
            WHEN quantity <= 0 THEN 'quantity_gt_0'
            WHEN unit_price < 0 THEN 'unit_price_gte_0'
            WHEN product_id NOT IN (SELECT id FROM shop_products) THEN 'unknown_product'
            WHEN customer_id NOT IN (SELECT id FROM shop_customers) THEN 'unknown_customer'
            ELSE 'accepted' END AS outcome
FROM $feed_lines
