-- Headline measures under year 2024, quarter 4, category Insumos and agent zones Sur and Oeste.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, b AS (
    SELECT s.*, p.unit_cost
    FROM cur s JOIN product_catalog p ON s.product_id = p.product_id AND p.category = 'Insumos'
    JOIN sales_agents a ON s.agent_id = a.agent_id AND a.zone IN ('Sur', 'Oeste')
), c AS (
    SELECT sum(CASE WHEN ok THEN amount END) AS revenue,
           sum(CASE WHEN ok THEN 1 END) AS transactions,
           CASE WHEN count(CASE WHEN ok THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN ok THEN customer_id END) + max(CASE WHEN ok AND customer_id IS NULL THEN 1 ELSE 0 END) END AS unique_customers,
           sum(CASE WHEN ok THEN quantity END) AS units_sold,
           sum(CASE WHEN ok THEN quantity * unit_cost END) AS total_cost,
           sum(CASE WHEN cancelled THEN 1 END) AS n_cancel, count(*) AS n_rows FROM b WHERE sale_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
), ly AS (
    SELECT sum(CASE WHEN ok THEN amount END) AS revenue_last_year
    FROM b WHERE sale_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
)
SELECT CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(transactions AS BIGINT) AS transactions,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_ratio,
       CAST(revenue_last_year AS DECIMAL(38,2)) AS revenue_last_year,
       CAST(CASE WHEN revenue IS NULL AND revenue_last_year IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(revenue_last_year, 0) END AS DOUBLE) / NULLIF(CAST(revenue_last_year AS DOUBLE), 0) AS yoy_ratio
FROM c, ly
