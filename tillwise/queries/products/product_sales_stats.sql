SELECT product_name, sum(quantity)::BIGINT AS units, sum(unit_price) AS price_sum,
       avg(unit_price)::DOUBLE AS mean_price, sum(revenue) AS revenue
FROM $sales
GROUP BY product_name
