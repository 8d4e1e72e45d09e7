SELECT table_name, row_id, column_name,
       CASE WHEN column_name = 'segment' AND value NOT IN ('Gold', 'Silver', 'Bronze')
              OR column_name = 'lifecycle' AND value NOT IN ('Stable', 'Viral', 'Obsolete')
              OR column_name = 'status' AND value NOT IN ('Completed', 'Pending', 'Cancelled', 'Returned')
              OR column_name = 'channel' AND value NOT IN ('Online', 'Store', 'Phone', 'App') THEN 'choice'
            WHEN column_name = 'name' AND length(value) > 100
              OR column_name = 'email' AND length(value) > 254
              OR column_name IN ('city', 'category', 'brand') AND length(value) > 50
              OR column_name IN ('state', 'region') AND length(value) > 30 THEN 'length'
            WHEN column_name IN ('created_at', 'order_date', 'delivery_date')
             AND (value NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                  OR value < '0001' OR try_cast(value AS DATE) IS NULL)
                THEN 'date'
            WHEN column_name = 'quantity' AND value NOT SIMILAR TO '-?[0-9]{1,9}' THEN 'integer'
            WHEN column_name IN ('cost', 'suggested_price', 'unit_price', 'unit_cost')
             AND value NOT SIMILAR TO '-?[0-9]{1,8}([.][0-9]{1,2})?' THEN 'decimal'
            WHEN column_name = 'discount_applied' AND value NOT SIMILAR TO '-?[0-9]{1,3}([.][0-9]{1,2})?' THEN 'decimal'
       END AS rule
FROM $intake_cells
WHERE value IS NOT NULL AND rule IS NOT NULL
