WITH members AS (SELECT DISTINCT order_id, product_name FROM $sales),
popularity AS (SELECT product_name AS name, count(*) AS baskets FROM members GROUP BY ALL),
together AS (
    SELECT a.product_name, b.product_name AS suggested_name, count(*) AS orders
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.product_name <> b.product_name
    GROUP BY ALL
)
SELECT product_name,
       (row_number() OVER (PARTITION BY product_name ORDER BY orders DESC, suggested_name))::INT AS place,
       suggested_name,
       orders,
       orders / own.baskets AS confidence,
       orders / own.baskets / (other.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM together
JOIN popularity own ON own.name = product_name
JOIN popularity other ON other.name = suggested_name
QUALIFY place <= 3
