-- Agents with sales ordered by zone, then completed revenue descending.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT zone, agent_name, CAST(rev AS DECIMAL(38,2)) AS revenue FROM (SELECT d.agent_id, a.agent_name, a.zone, sum(d.amount) AS rev FROM done d JOIN sales_agents a ON d.agent_id = a.agent_id GROUP BY 1, 2, 3) ORDER BY zone, rev DESC, agent_name
