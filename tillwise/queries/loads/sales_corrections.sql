WITH updates AS (SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS change_day FROM order_updates),
versions AS (
    SELECT *, NULL::BIGINT AS update_id, NULL::DATE AS known_from FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, delivery_date, status, channel, update_id, change_day FROM updates
),
-- Each order as it stood before (-1) and after (1) each day on which it has an update.
states AS (
    SELECT d.change_day, d.sign, v.*
    FROM (SELECT *, unnest([-1, 1]) AS sign FROM (SELECT DISTINCT order_id, change_day FROM updates)) d
    JOIN versions v ON v.id = d.order_id
    WHERE known_from IS NULL OR known_from < d.change_day OR (known_from = d.change_day AND sign = 1)
    QUALIFY row_number() OVER (PARTITION BY d.change_day, d.sign, v.id ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT o.change_day, i.id AS item_id, o.sign, i.order_id, o.customer_id, o.order_date, o.delivery_date, o.channel,
       p.name AS product_name, c.region AS stored_region,
       i.quantity * o.sign AS quantity,
       i.unit_price::DECIMAL(38, 2) * i.quantity * o.sign AS revenue,
       (i.unit_price - i.unit_cost)::DECIMAL(38, 2) * i.quantity * o.sign AS profit
FROM states o
JOIN shop_order_items i ON i.order_id = o.id
JOIN shop_products p ON p.id = i.product_id
JOIN shop_customers c ON c.id = o.customer_id
WHERE o.status = 'Completed'
QUALIFY count(*) OVER (PARTITION BY o.change_day, i.id, o.customer_id, o.order_date, o.delivery_date, o.channel) = 1
