SELECT item_id, order_id, customer_id, product_id, quantity, unit_price, revenue FROM $sales
