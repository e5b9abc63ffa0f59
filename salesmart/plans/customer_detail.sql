-- Completed revenue, buyers and mean ticket per customer segment and region.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), c AS (SELECT DISTINCT * FROM customer_accounts)
, m AS (
    SELECT c.segment, c.region, sum(CASE WHEN s.ok THEN s.amount END) AS revenue,
           sum(CASE WHEN s.ok THEN 1 END) AS transactions,
           CASE WHEN count(CASE WHEN s.ok THEN 1 END) > 0 THEN count(DISTINCT CASE WHEN s.ok THEN s.customer_id END) + max(CASE WHEN s.ok AND s.customer_id IS NULL THEN 1 ELSE 0 END) END AS unique_customers
    FROM cur s LEFT JOIN c ON s.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT segment, region, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS avg_ticket
FROM m WHERE coalesce(revenue, unique_customers) IS NOT NULL ORDER BY segment, region
