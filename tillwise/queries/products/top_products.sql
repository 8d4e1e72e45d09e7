SELECT product_name,
       (row_number() OVER (ORDER BY units DESC, product_name DESC))::INT AS place,
       units,
       (SELECT arg_max(lifecycle, id) FROM shop_products WHERE name = product_name) AS lifecycle
FROM $product_sales_stats
QUALIFY place <= 100
