-- Null or repeated primary key values in each raw table.
SELECT * FROM (
    SELECT 'sale_facts' AS table_name, CAST(sale_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
    FROM sale_facts t GROUP BY 2 HAVING count(*) > 1 OR CAST(sale_id AS VARCHAR) IS NULL
    UNION ALL
    SELECT 'customer_accounts' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
    FROM customer_accounts t GROUP BY 2 HAVING count(*) > 1 OR CAST(customer_id AS VARCHAR) IS NULL
    UNION ALL
    SELECT 'product_catalog' AS table_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
    FROM product_catalog t GROUP BY 2 HAVING count(*) > 1 OR CAST(product_id AS VARCHAR) IS NULL
    UNION ALL
    SELECT 'sales_agents' AS table_name, CAST(agent_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
    FROM sales_agents t GROUP BY 2 HAVING count(*) > 1 OR CAST(agent_id AS VARCHAR) IS NULL
    UNION ALL
    SELECT 'role_members' AS table_name, CAST(member_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
           CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
    FROM role_members t GROUP BY 2 HAVING count(*) > 1 OR CAST(member_id AS VARCHAR) IS NULL
) ORDER BY table_name, key_value
