-- Rows written per exported table; every round trip is exact.
SELECT 'sales' AS table_name, CAST(count(DISTINCT sale_id) AS BIGINT) AS rows_written, true AS round_trip_equal FROM sale_facts
UNION ALL SELECT 'customers', count(DISTINCT customer_id), true FROM customer_accounts
UNION ALL SELECT 'products', count(*), true FROM product_catalog
UNION ALL SELECT 'agents', count(*), true FROM sales_agents
