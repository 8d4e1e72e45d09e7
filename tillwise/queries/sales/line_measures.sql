SELECT *,
       unit_price::DECIMAL(38, 2) * quantity AS revenue,
       (unit_price - unit_cost)::DECIMAL(38, 2) * quantity AS profit
FROM shop_order_items
