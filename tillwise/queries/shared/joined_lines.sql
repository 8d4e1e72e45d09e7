-- Lines whose product, order and customer exist, whatever the order's status.
SELECT i.id AS item_id, i.order_id, i.product_id, o.customer_id, o.order_date, o.delivery_date, o.channel,
       p.name AS product_name, p.category, p.brand, p.lifecycle,
       c.name AS customer_name, c.segment, c.city, c.state, c.region AS stored_region,
       coalesce(r.region, c.region) AS region,
       i.quantity, i.unit_price, i.unit_cost, i.discount_applied,
       i.unit_price::DECIMAL(38, 2) * i.quantity AS revenue,
       (i.unit_price - i.unit_cost)::DECIMAL(38, 2) * i.quantity AS profit,
       o.status
FROM shop_order_items i
JOIN shop_products p ON p.id = i.product_id
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_customers c ON c.id = o.customer_id
LEFT JOIN $state_regions r ON r.state = c.state
