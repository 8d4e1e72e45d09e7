WITH states AS (
    SELECT id AS order_id, * EXCLUDE (id) FROM shop_orders
    UNION ALL BY NAME SELECT DISTINCT * FROM order_updates
),
versions AS (
    SELECT *, (customer_id, order_date, delivery_date, status, channel) AS tracked
    FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_id ORDER BY update_id NULLS FIRST)
)
SELECT order_id, (row_number() OVER in_order)::INT AS version, update_id,
       customer_id, order_date, delivery_date, status, channel,
       changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to,
       lead(update_id) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY order_id ORDER BY update_id NULLS FIRST)
