-- Declared-type, null and text-length counts for every column of the raw tables.
SELECT 'sale_facts' AS table_name, 'sale_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(sale_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'sale_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(sale_date) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'agent_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(agent_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'zone' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(zone) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(30 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(zone) > 30 THEN 1 END) AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(quantity) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'unit_price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(unit_price) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'discount' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(discount) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(amount) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(payment_type) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(25 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(payment_type) > 25 THEN 1 END) AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(status) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(12 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(status) > 12 THEN 1 END) AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'sale_facts' AS table_name, 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(loaded_at) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sale_facts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(customer_name) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(150 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(customer_name) > 150 THEN 1 END) AS BIGINT) AS over_length FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'segment' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(segment) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(15 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(segment) > 15 THEN 1 END) AS BIGINT) AS over_length FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(city) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(50 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(city) > 50 THEN 1 END) AS BIGINT) AS over_length FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'region' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(region) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(20 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(region) > 20 THEN 1 END) AS BIGINT) AS over_length FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'signup_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(signup_date) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM customer_accounts
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(product_name) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(100 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(product_name) > 100 THEN 1 END) AS BIGINT) AS over_length FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(category) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(30 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(category) > 30 THEN 1 END) AS BIGINT) AS over_length FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'subcategory' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(subcategory) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(30 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(subcategory) > 30 THEN 1 END) AS BIGINT) AS over_length FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'list_price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(list_price) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'unit_cost' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(unit_cost) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM product_catalog
UNION ALL
SELECT 'sales_agents' AS table_name, 'agent_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(agent_id) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sales_agents
UNION ALL
SELECT 'sales_agents' AS table_name, 'agent_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(agent_name) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(100 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(agent_name) > 100 THEN 1 END) AS BIGINT) AS over_length FROM sales_agents
UNION ALL
SELECT 'sales_agents' AS table_name, 'zone' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(zone) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(30 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(zone) > 30 THEN 1 END) AS BIGINT) AS over_length FROM sales_agents
UNION ALL
SELECT 'sales_agents' AS table_name, 'manager' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(manager) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(100 AS INTEGER) AS max_length, CAST(count(CASE WHEN length(manager) > 100 THEN 1 END) AS BIGINT) AS over_length FROM sales_agents
UNION ALL
SELECT 'sales_agents' AS table_name, 'monthly_target' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(monthly_target) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sales_agents
UNION ALL
SELECT 'sales_agents' AS table_name, 'hire_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(hire_date) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS cast_failures,
       CAST(NULL AS INTEGER) AS max_length, CAST(0 AS BIGINT) AS over_length FROM sales_agents
ORDER BY table_name, column_name
