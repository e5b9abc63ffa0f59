-- Monthly completed revenue with a running total restarting each year.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT year_month, CAST(rev AS DECIMAL(38,2)) AS revenue, CAST(sum(rev) OVER (PARTITION BY substr(year_month, 1, 4) ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running FROM (SELECT strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS rev FROM done GROUP BY 1)
