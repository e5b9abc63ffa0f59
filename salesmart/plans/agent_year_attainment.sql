-- Per agent and year: revenue, mean per calendar month, target and attainment.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), tgt AS (
    SELECT agent_name, avg(t) AS monthly_target
    FROM (SELECT agent_name, avg(monthly_target) AS t FROM sales_agents GROUP BY 1) GROUP BY 1
)
, cells AS (
    SELECT DISTINCT a.agent_name, y.year FROM sales_agents a, (VALUES (2023), (2024)) y(year)
), rev AS (
    SELECT a.agent_name, year(s.sale_date) AS year, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s JOIN sales_agents a ON s.agent_id = a.agent_id
    WHERE s.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2
), x AS (
    SELECT c.agent_name, CAST(c.year AS INTEGER) AS year, CAST(r.revenue AS DECIMAL(38,2)) AS revenue,
           CAST(r.revenue AS DOUBLE) / 12 AS avg_monthly_revenue,
           CAST(t.monthly_target AS DOUBLE) AS monthly_target,
           (CAST(r.revenue AS DOUBLE) / 12) / NULLIF(CAST(t.monthly_target AS DOUBLE), 0) AS target_attainment
    FROM cells c LEFT JOIN rev r ON c.agent_name = r.agent_name AND c.year = r.year
    LEFT JOIN tgt t ON c.agent_name = t.agent_name
)
SELECT * FROM x WHERE coalesce(revenue, avg_monthly_revenue, monthly_target, target_attainment) IS NOT NULL
ORDER BY agent_name, year
