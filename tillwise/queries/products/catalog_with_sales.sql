SELECT id AS product_id, name AS product_name, coalesce(units, 0) AS units, coalesce(price_sum, 0) AS price_sum,
       mean_price, coalesce(revenue, 0) AS revenue
FROM shop_products
LEFT JOIN $product_sales_stats stats ON stats.product_name = name
