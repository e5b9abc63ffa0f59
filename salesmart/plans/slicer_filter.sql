-- Completed sales of 2024 Q4 in category Insumos sold by agents of zones Sur or Oeste.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, amount FROM done
WHERE year(sale_date) = 2024 AND quarter(sale_date) = 4
  AND product_id IN (SELECT product_id FROM product_catalog WHERE category = 'Insumos')
  AND agent_id IN (SELECT agent_id FROM sales_agents WHERE zone IN ('Sur', 'Oeste'))
