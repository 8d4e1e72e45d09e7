-- Each line of the feed once.
SELECT DISTINCT *,
       make_timestamp(epoch_us(sold_at))::DATE AS sale_day,
       unit_price::DECIMAL(38, 2) * quantity AS revenue
FROM order_line_feed
