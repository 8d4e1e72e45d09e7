SELECT product_name, place, units FROM $top_products WHERE place <= 10
