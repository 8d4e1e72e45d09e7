SELECT regions.region, coalesce(sum(revenue), 0) AS revenue
FROM (SELECT DISTINCT region FROM $state_regions) regions
LEFT JOIN $sales ON stored_region = regions.region
GROUP BY regions.region
