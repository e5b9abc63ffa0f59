-- One row over all completed sales: revenue, rows and distinct buyers.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM done
