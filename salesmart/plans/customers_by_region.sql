-- Completed revenue per customer region.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), c AS (SELECT DISTINCT * FROM customer_accounts)
, m AS (
    SELECT c.region, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s LEFT JOIN c ON s.customer_id = c.customer_id GROUP BY 1
)
SELECT region, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM m WHERE revenue IS NOT NULL ORDER BY region
