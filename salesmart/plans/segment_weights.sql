-- Customer draw weight from segment (Corporativo 4.5, Pyme 2, Particular 1, else 0), summing to one.
WITH c AS (
    SELECT DISTINCT customer_id, segment FROM customer_accounts
), f AS (
    SELECT customer_id, segment,
           CASE segment WHEN 'Corporativo' THEN 4.5 WHEN 'Pyme' THEN 2.0 WHEN 'Particular' THEN 1.0 ELSE 0.0 END AS factor
    FROM c
)
SELECT customer_id, segment, CAST(factor AS DOUBLE) / sum(CAST(factor AS DOUBLE)) OVER () AS weight
FROM f ORDER BY customer_id
