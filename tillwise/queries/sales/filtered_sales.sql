SELECT item_id, order_id, customer_id, order_date, region, revenue, profit
FROM $sales
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
  AND (region IN ('Sudeste', 'Sul', 'Nordeste') OR region IS NULL)
