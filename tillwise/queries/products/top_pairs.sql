SELECT name_a, name_b, (row_number() OVER (ORDER BY orders DESC, name_a, name_b))::INT AS place,
       name_a || ' + ' || name_b AS label, orders
FROM $product_pairs
QUALIFY place <= 8
