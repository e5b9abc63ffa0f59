-- Each buyer's last purchase and days since the latest completed sale date of all.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT customer_id, max(sale_date) AS last_purchase, CAST((SELECT max(sale_date) FROM done) - max(sale_date) AS INTEGER) AS days_inactive FROM done WHERE customer_id IS NOT NULL GROUP BY 1
