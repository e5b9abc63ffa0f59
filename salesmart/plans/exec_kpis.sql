-- Executive cards over all current sales of any date.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT sum(CASE WHEN ok THEN amount END) AS revenue,
           sum(CASE WHEN ok THEN 1 END) AS transactions,
           CASE WHEN count(CASE WHEN ok THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN ok THEN customer_id END) + max(CASE WHEN ok AND customer_id IS NULL THEN 1 ELSE 0 END) END AS unique_customers,
           sum(CASE WHEN ok THEN quantity END) AS units_sold,
           sum(CASE WHEN ok THEN quantity * unit_cost END) AS total_cost,
           sum(CASE WHEN cancelled THEN 1 END) AS n_cancel, count(*) AS n_rows
    FROM (SELECT s.*, p.unit_cost FROM cur s LEFT JOIN product_catalog p ON s.product_id = p.product_id)
)
SELECT CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(transactions AS BIGINT) AS transactions,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS avg_ticket,
       CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_ratio,
       CAST(unique_customers AS BIGINT) AS unique_customers
FROM m
