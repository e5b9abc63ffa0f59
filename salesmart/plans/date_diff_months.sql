-- Per buyer: whole months from first to last completed purchase.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT customer_id, CAST(12 * (year(l) - year(f)) + month(l) - month(f) - CASE WHEN day(l) < day(f) THEN 1 ELSE 0 END AS INTEGER) AS months
FROM (SELECT customer_id, min(sale_date) AS f, max(sale_date) AS l FROM done WHERE customer_id IS NOT NULL GROUP BY 1)
