-- Customer cards over all current sales: buyers, revenue per buyer, cancellation rate.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (SELECT sum(CASE WHEN ok THEN amount END) AS revenue,
           sum(CASE WHEN ok THEN 1 END) AS transactions,
           CASE WHEN count(CASE WHEN ok THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN ok THEN customer_id END) + max(CASE WHEN ok AND customer_id IS NULL THEN 1 ELSE 0 END) END AS unique_customers,
           sum(CASE WHEN ok THEN quantity END) AS units_sold,
           sum(CASE WHEN ok THEN NULL END) AS total_cost,
           sum(CASE WHEN cancelled THEN 1 END) AS n_cancel, count(*) AS n_rows FROM cur)
SELECT CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0) AS avg_customer_value,
       CAST(n_cancel AS DOUBLE) / NULLIF(CAST(n_rows AS DOUBLE), 0) AS cancellation_rate
FROM m
