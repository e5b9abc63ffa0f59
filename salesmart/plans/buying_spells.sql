-- Runs of purchase days with at most 30 days between them, per customer.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, d AS (
    SELECT customer_id, sale_date, sum(amount) AS revenue FROM cur
    WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL GROUP BY 1, 2
)
, p AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS pause FROM d)
, n AS (SELECT *, 1 + count(*) FILTER (pause > 30) OVER (PARTITION BY customer_id ORDER BY sale_date) AS spell FROM p)
SELECT customer_id, CAST(spell AS INTEGER) AS spell, min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(*) AS purchase_days, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(max(pause) FILTER (pause > 30) AS INTEGER) AS pause_days
FROM n GROUP BY 1, 2
