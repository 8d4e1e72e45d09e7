WITH latest AS (
    SELECT order_id AS id, customer_id, order_date, delivery_date, status, channel, update_id AS last_update_id
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC) = 1
)
SELECT u.*,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (o.customer_id, o.order_date, o.delivery_date, o.status, o.channel)
               = (u.customer_id, u.order_date, u.delivery_date, u.status, u.channel) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM latest u
LEFT JOIN shop_orders o ON o.id = u.id
UNION ALL
SELECT *, NULL, 'unchanged' FROM shop_orders ANTI JOIN latest USING (id)
