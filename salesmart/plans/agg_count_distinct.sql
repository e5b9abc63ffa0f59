-- Per month of completed sales: distinct customers, products and agents.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT strftime(sale_date, '%Y-%m') AS year_month, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products, count(DISTINCT agent_id) AS agents FROM done GROUP BY 1
