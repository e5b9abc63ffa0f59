-- Revenue per agent and month joined to the agent after aggregating.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT m.agent_id, m.year_month, a.agent_name, CAST(m.revenue AS DECIMAL(38,2)) AS revenue
FROM (SELECT agent_id, strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS revenue FROM done GROUP BY 1, 2) m
JOIN sales_agents a ON m.agent_id = a.agent_id
