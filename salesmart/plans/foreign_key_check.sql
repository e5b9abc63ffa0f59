-- Current sales whose customer, product, agent or date has no dimension row.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT 'customer' AS relationship, customer_id AS key_value, CAST(count(*) AS BIGINT) AS sales FROM cur
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'product', product_id, CAST(count(*) AS BIGINT) FROM cur
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY 2
UNION ALL
SELECT 'agent', agent_id, CAST(count(*) AS BIGINT) FROM cur
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM sales_agents) GROUP BY 2
UNION ALL
SELECT 'calendar', strftime(sale_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT) FROM cur
WHERE sale_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 2
ORDER BY 1, 2
