-- Agents dense-ranked by completed revenue rounded to whole pesos.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT agent_id, CAST(round(rev, 0) AS BIGINT) AS revenue, CAST(dense_rank() OVER (ORDER BY round(rev, 0) DESC) AS INTEGER) AS rank FROM (SELECT d.agent_id, a.agent_name, a.zone, sum(d.amount) AS rev FROM done d JOIN sales_agents a ON d.agent_id = a.agent_id GROUP BY 1, 2, 3)
