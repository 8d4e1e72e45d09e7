SELECT id AS item_id, order_id, product_id, quantity, revenue FROM $line_measures WHERE quantity >= 20
