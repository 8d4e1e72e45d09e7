WITH members AS (SELECT DISTINCT order_id, product_id FROM $sales),
twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS ids
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
),
threes AS (
    SELECT a.order_id, list_append(a.ids, b.product_id) AS ids
    FROM twos a JOIN members b ON a.order_id = b.order_id AND a.ids[2] < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.ids, b.product_id) >= 10
),
fours AS (
    SELECT a.order_id, list_append(a.ids, b.product_id) AS ids
    FROM threes a JOIN members b ON a.order_id = b.order_id AND a.ids[3] < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.ids, b.product_id) >= 10
)
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INT AS bundle_size, count(*) AS orders
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
