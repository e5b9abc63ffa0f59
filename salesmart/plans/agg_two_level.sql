-- Per agent: mean and best month of completed revenue.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT agent_id, avg(CAST(rev AS DOUBLE)) AS avg_month_revenue, CAST(max(rev) AS DECIMAL(38,2)) AS best_month_revenue FROM (SELECT agent_id, strftime(sale_date, '%Y-%m') AS ym, sum(amount) AS rev FROM done GROUP BY 1, 2) GROUP BY 1
