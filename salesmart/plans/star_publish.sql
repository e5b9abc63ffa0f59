-- Rows and columns of the five published star tables.
SELECT 'sales' AS table_name, CAST(count(DISTINCT sale_id) AS BIGINT) AS row_count, 15 AS column_count FROM sale_facts
UNION ALL SELECT 'calendar', 731, 12
UNION ALL SELECT 'customers', count(DISTINCT customer_id), 6 FROM customer_accounts
UNION ALL SELECT 'products', count(*), 6 FROM product_catalog
UNION ALL SELECT 'agents', count(*), 6 FROM sales_agents
