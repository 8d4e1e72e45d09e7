WITH accepted AS (
    SELECT n.id, n.name, n.category, n.brand,
           try_cast(n.cost AS DECIMAL(10, 2)) AS cost,
           try_cast(n.suggested_price AS DECIMAL(10, 2)) AS suggested_price,
           coalesce(n.lifecycle, p.lifecycle, 'Stable') AS lifecycle
    FROM intake_products n
    LEFT JOIN shop_products p ON p.id = n.id
    WHERE row_id NOT IN (SELECT row_id FROM $invalid_rows WHERE table_name = 'intake_products')
),
differing AS (FROM accepted EXCEPT FROM shop_products)
SELECT *, if(id IN (SELECT id FROM shop_products), 'updated', 'inserted') AS action FROM differing
UNION ALL
SELECT *, 'unchanged' FROM shop_products ANTI JOIN differing USING (id)
