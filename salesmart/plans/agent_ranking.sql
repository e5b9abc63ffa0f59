-- Agent revenue, mean over months with sales, attainment and three rankings.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), s AS (
    SELECT * FROM cur WHERE lower(rtrim(status)) = 'completada'
), am AS (
    SELECT agent_id, strftime(sale_date, '%Y-%m') AS ym, sum(amount) AS mrev FROM s GROUP BY 1, 2
), r AS (
    SELECT a.agent_name AS agent, a.zone, a.manager, a.monthly_target,
           CAST(round(sum(am.mrev), 0) AS BIGINT) AS revenue,
           CAST(round(avg(am.mrev), 0) AS BIGINT) AS avg_monthly_revenue
    FROM am JOIN sales_agents a ON am.agent_id = a.agent_id
    GROUP BY a.agent_id, a.agent_name, a.zone, a.manager, a.monthly_target
)
SELECT agent, zone, manager, revenue, avg_monthly_revenue, monthly_target,
       round(avg_monthly_revenue / NULLIF(monthly_target, 0) * 100, 1) AS attainment_pct,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS overall_rank,
       CAST(rank() OVER (PARTITION BY zone ORDER BY revenue DESC) AS INTEGER) AS zone_rank,
       CAST(dense_rank() OVER (ORDER BY round(avg_monthly_revenue / NULLIF(monthly_target, 0), 4)
                               DESC NULLS LAST) AS INTEGER) AS attainment_rank
FROM r ORDER BY overall_rank, agent
