WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM (SELECT DISTINCT order_id, product_id FROM $sales)
),
links AS MATERIALIZED (
    SELECT a.product_id AS here, b.product_id AS there
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY here, there, a.baskets, b.baskets
    HAVING count(*) >= 5 AND count(*) * (SELECT count(DISTINCT order_id) FROM members) >= 2 * a.baskets * b.baskets
),
reachable(product_id, origin) AS (
    SELECT id, id FROM shop_products
    UNION
    SELECT there, origin FROM reachable JOIN links ON here = product_id WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reachable GROUP BY product_id)
