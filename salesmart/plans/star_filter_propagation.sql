-- Every agent with its completed revenue on category Insumos.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT a.agent_id, a.agent_name, CAST(r.revenue AS DECIMAL(38,2)) AS revenue FROM sales_agents a LEFT JOIN (
    SELECT agent_id, sum(amount) AS revenue FROM done
    WHERE product_id IN (SELECT product_id FROM product_catalog WHERE category = 'Insumos') GROUP BY 1) r
ON a.agent_id = r.agent_id
