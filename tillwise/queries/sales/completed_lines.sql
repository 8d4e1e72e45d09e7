SELECT * FROM shop_order_items WHERE order_id IN (SELECT id FROM $completed_orders)
