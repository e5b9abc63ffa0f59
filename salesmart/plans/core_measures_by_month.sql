-- Additive and ratio report measures for every calendar month.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), cal AS (
    SELECT CAST(d AS DATE) AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
           strftime(d, '%Y-%m') AS year_month
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
)
, r AS (
    SELECT c.year_month, s.*, p.unit_cost
    FROM cur s JOIN cal c ON s.sale_date = c.date
    LEFT JOIN product_catalog p ON s.product_id = p.product_id
), m AS (
    SELECT year_month, sum(CASE WHEN ok THEN amount END) AS revenue,
           sum(CASE WHEN ok THEN 1 END) AS transactions,
           CASE WHEN count(CASE WHEN ok THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN ok THEN customer_id END) + max(CASE WHEN ok AND customer_id IS NULL THEN 1 ELSE 0 END) END AS unique_customers,
           sum(CASE WHEN ok THEN quantity END) AS units_sold,
           sum(CASE WHEN ok THEN quantity * unit_cost END) AS total_cost,
           sum(CASE WHEN cancelled THEN 1 END) AS n_cancel, count(*) AS n_rows
    FROM r GROUP BY 1
), x AS (
    SELECT year_month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(transactions AS BIGINT) AS transactions,
           CAST(revenue AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS avg_ticket,
           CAST(unique_customers AS BIGINT) AS unique_customers,
           CAST(units_sold AS BIGINT) AS units_sold,
           CAST(total_cost AS DECIMAL(38,2)) AS total_cost,
           CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DECIMAL(38,2)) AS gross_margin,
           CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_ratio,
           CAST(revenue AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0) AS avg_customer_value,
           CAST(n_cancel AS DOUBLE) / NULLIF(CAST(n_rows AS DOUBLE), 0) AS cancellation_rate
    FROM m
)
SELECT * FROM x
WHERE coalesce(revenue, transactions, avg_ticket, unique_customers, units_sold, total_cost, gross_margin,
               margin_ratio, avg_customer_value, cancellation_rate) IS NOT NULL
ORDER BY year_month
