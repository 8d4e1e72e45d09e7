SELECT stored_region, region, count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue,
       stored_region IS DISTINCT FROM region AS mismatch
FROM $sales
GROUP BY stored_region, region
