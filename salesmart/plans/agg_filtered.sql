-- Per month of current sales: completed revenue, cancelled revenue and pending rows.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT strftime(sale_date, '%Y-%m') AS year_month, CAST(sum(CASE WHEN ok THEN amount END) AS DECIMAL(38,2)) AS completed_revenue,
       CAST(sum(CASE WHEN cancelled THEN amount END) AS DECIMAL(38,2)) AS cancelled_revenue,
       count(CASE WHEN lower(rtrim(status)) = 'pendiente' THEN 1 END) AS pending_rows
FROM cur GROUP BY 1
