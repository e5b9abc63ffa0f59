-- Agent matrix by name and zone with subtotals, dense rank and attainment band.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, r AS (
    SELECT a.agent_name, a.zone, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s LEFT JOIN sales_agents a ON s.agent_id = a.agent_id GROUP BY 1, 2
), names AS (
    SELECT agent_name, zone, avg(monthly_target) AS t FROM sales_agents GROUP BY 1, 2
), leaf AS (
    SELECT coalesce(n.agent_name, r.agent_name) AS agent_name, coalesce(n.zone, r.zone) AS zone,
           r.revenue, n.t AS monthly_target
    FROM names n FULL JOIN r ON n.agent_name IS NOT DISTINCT FROM r.agent_name AND n.zone IS NOT DISTINCT FROM r.zone
), agent AS (
    SELECT agent_name, CAST(NULL AS VARCHAR) AS zone, sum(revenue) AS revenue, avg(monthly_target) AS monthly_target
    FROM leaf GROUP BY 1
), total AS (
    SELECT CAST(NULL AS VARCHAR) AS agent_name, CAST(NULL AS VARCHAR) AS zone,
           (SELECT sum(revenue) FROM r) AS revenue,
           (SELECT avg(t) FROM (SELECT agent_name, avg(monthly_target) AS t FROM sales_agents GROUP BY 1)) AS monthly_target
), levels AS (
    SELECT 'leaf' AS level, *, CASE WHEN agent_name IS NOT NULL THEN dense_rank() OVER (
               PARTITION BY zone, agent_name IS NOT NULL ORDER BY coalesce(revenue, 0) DESC) END AS agent_rank
    FROM leaf
    UNION ALL
    SELECT 'agent', *, CASE WHEN agent_name IS NOT NULL THEN dense_rank() OVER (
               PARTITION BY agent_name IS NOT NULL ORDER BY coalesce(revenue, 0) DESC) END
    FROM agent
    UNION ALL
    SELECT 'total', *, NULL FROM total
), x AS (
    SELECT level, agent_name, zone, CAST(revenue AS DECIMAL(38,2)) AS revenue,
           CAST(revenue AS DOUBLE) / 24 AS avg_monthly_revenue,
           CAST(monthly_target AS DOUBLE) AS monthly_target,
           (CAST(revenue AS DOUBLE) / 24) / NULLIF(CAST(monthly_target AS DOUBLE), 0) AS target_attainment,
           CAST(agent_rank AS INTEGER) AS agent_rank
    FROM levels
)
SELECT *, CASE WHEN target_attainment IS NULL THEN NULL WHEN target_attainment < 0.8 THEN 'bajo'
               WHEN target_attainment > 1.0 THEN 'alto' ELSE 'medio' END AS band
FROM x WHERE coalesce(revenue, avg_monthly_revenue, monthly_target, target_attainment, agent_rank) IS NOT NULL
ORDER BY level, agent_name, zone
