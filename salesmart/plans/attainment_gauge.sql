-- Overall target attainment with the gauge's fixed minimum, maximum and goal.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, rev AS (SELECT sum(CASE WHEN ok THEN amount END) AS revenue FROM cur),
ref AS (
    SELECT avg(t) AS target FROM (SELECT agent_name, avg(monthly_target) AS t FROM sales_agents GROUP BY 1)
)
SELECT (CAST(revenue AS DOUBLE) / 24) / NULLIF(CAST(target AS DOUBLE), 0) AS target_attainment,
       CAST(0 AS DOUBLE) AS gauge_min, CAST(1.5 AS DOUBLE) AS gauge_max, CAST(1 AS DOUBLE) AS gauge_goal
FROM rev, ref
WHERE (CAST(revenue AS DOUBLE) / 24) / NULLIF(CAST(target AS DOUBLE), 0) IS NOT NULL
