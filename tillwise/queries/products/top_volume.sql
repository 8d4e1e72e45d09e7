SELECT product_name, (row_number() OVER (ORDER BY units DESC, product_name))::INT AS place, units
FROM $product_sales_stats
QUALIFY place <= 10
