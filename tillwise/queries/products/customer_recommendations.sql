WITH owned AS (SELECT DISTINCT customer_id, product_name AS because_of FROM $sales),
pairs AS $product_pairs,
partners AS (
    SELECT name_a AS because_of, name_b AS suggested_name, orders FROM pairs
    UNION ALL SELECT name_b, name_a, orders FROM pairs
),
candidates AS (
    SELECT customer_id, suggested_name, because_of, orders
    FROM owned o
    JOIN partners USING (because_of)
    WHERE NOT EXISTS (FROM owned own WHERE own.customer_id = o.customer_id AND own.because_of = suggested_name)
    QUALIFY row_number() OVER (PARTITION BY customer_id, suggested_name ORDER BY orders DESC, because_of) = 1
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY orders DESC, suggested_name))::INT AS place,
       suggested_name, because_of, orders
FROM candidates
QUALIFY place <= 3
