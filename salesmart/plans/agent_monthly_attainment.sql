-- Per agent and month: completed revenue, target attainment and rank within the zone.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT s.agent_id, strftime(s.sale_date, '%Y-%m') AS year_month, a.agent_name, a.zone, a.monthly_target,
           sum(s.amount) AS revenue
    FROM cur s JOIN sales_agents a ON s.agent_id = a.agent_id WHERE s.ok
    GROUP BY 1, 2, 3, 4, 5
)
SELECT agent_id, year_month, agent_name, zone, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(monthly_target AS DOUBLE), 0) AS attainment,
       CAST(rank() OVER (PARTITION BY zone, year_month ORDER BY revenue DESC) AS INTEGER) AS zone_rank
FROM m ORDER BY agent_id, year_month
