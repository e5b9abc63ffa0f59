-- How overdue each customer's next purchase is, by the median gap between their purchase days.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, d AS (SELECT DISTINCT customer_id, sale_date FROM cur WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL)
, g AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, max(sale_date) AS last_purchase, CAST(median(gap) AS DOUBLE) AS usual_gap,
       CAST((SELECT max(sale_date) FROM d) - max(sale_date) - median(gap) AS DOUBLE) AS days_overdue
FROM g GROUP BY 1 HAVING count(*) >= 2
