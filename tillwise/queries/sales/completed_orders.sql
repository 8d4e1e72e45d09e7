SELECT * FROM shop_orders WHERE status = 'Completed'
