-- Per agent and month: revenue over monthly target and change against the agent's previous month.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
m AS (SELECT d.agent_id, strftime(d.sale_date, '%Y-%m') AS year_month, sum(d.amount) AS rev, a.monthly_target
           FROM done d JOIN sales_agents a ON d.agent_id = a.agent_id GROUP BY 1, 2, 4)
SELECT agent_id, year_month, CAST(rev AS DOUBLE) / NULLIF(CAST(monthly_target AS DOUBLE), 0) AS to_target,
       round((rev - lag(rev) OVER (PARTITION BY agent_id ORDER BY year_month)) / NULLIF(lag(rev) OVER (PARTITION BY agent_id ORDER BY year_month), 0) * 100, 2) AS change_pct
FROM m
