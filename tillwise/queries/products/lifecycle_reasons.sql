SELECT product_id, product_name, category, lifecycle, units, price_sum,
       CASE lifecycle
           WHEN 'Viral' THEN CASE WHEN units > 1000 THEN 'Alto volume'
                                  WHEN price_sum > 50000 THEN 'Alto faturamento'
                                  ELSE 'Tendência crescente' END
           WHEN 'Stable' THEN CASE WHEN units > 500 THEN 'Volume consistente'
                                   WHEN price_sum > 20000 THEN 'Faturamento estável'
                                   ELSE 'Desempenho previsível' END
           ELSE if(units < 100, 'Baixo volume', 'Vendas em declínio')
       END AS reason
FROM $catalog_with_sales
JOIN shop_products ON id = product_id
