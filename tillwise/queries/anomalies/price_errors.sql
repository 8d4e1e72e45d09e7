SELECT id AS item_id, order_id, product_id, quantity, unit_price, unit_cost FROM shop_order_items WHERE unit_price <= 2
