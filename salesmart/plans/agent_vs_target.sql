-- Completed revenue per agent with the agents' mean monthly target as reference value.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT a.agent_name, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s JOIN sales_agents a ON s.agent_id = a.agent_id GROUP BY 1
), ref AS (
    SELECT CAST(avg(t) AS DOUBLE) AS reference_target
    FROM (SELECT agent_name, avg(monthly_target) AS t FROM sales_agents GROUP BY 1)
)
SELECT agent_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, reference_target
FROM m, ref WHERE revenue IS NOT NULL ORDER BY agent_name
