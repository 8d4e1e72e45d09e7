SELECT product_name, units FROM $product_sales_stats
