-- Per buyer: first and last completed purchase date.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT customer_id, min(sale_date) AS first_purchase, max(sale_date) AS last_purchase FROM done WHERE customer_id IS NOT NULL GROUP BY 1
