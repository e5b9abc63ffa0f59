-- Raw and published rows per table.
SELECT 'sale_facts' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT sale_id) AS BIGINT) AS published_rows FROM sale_facts
UNION ALL
SELECT 'customer_accounts', count(*), count(DISTINCT customer_id) FROM customer_accounts
UNION ALL
SELECT 'product_catalog', count(*), count(*) FROM product_catalog
UNION ALL
SELECT 'sales_agents', count(*), count(*) FROM sales_agents
UNION ALL
SELECT 'role_members', count(*), (SELECT count(*) FROM (SELECT DISTINCT user_login, role_name FROM role_members))
FROM role_members
UNION ALL
SELECT 'calendar', NULL, 731
