-- Each completed sale with its customer's first completed purchase date.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, customer_id, min(sale_date) OVER (PARTITION BY customer_id) AS first_purchase
FROM done WHERE customer_id IS NOT NULL
