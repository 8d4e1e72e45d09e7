SELECT c.id AS customer_id, c.state, c.region AS stored_region, coalesce(r.region, c.region) AS region
FROM shop_customers c
LEFT JOIN $state_regions r ON r.state = c.state
