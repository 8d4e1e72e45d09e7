SELECT stages.lifecycle,
       count(id) AS products,
       count(id) / nullif((SELECT count(*) FROM shop_products), 0) * 100 AS share_pct
FROM (VALUES ('Stable'), ('Viral'), ('Obsolete')) stages(lifecycle)
LEFT JOIN shop_products p ON p.lifecycle = stages.lifecycle
GROUP BY stages.lifecycle
