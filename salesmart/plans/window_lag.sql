-- Monthly completed revenue with the values 1 and 12 rows earlier.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT year_month, CAST(rev AS DECIMAL(38,2)) AS revenue, CAST(lag(rev, 1) OVER (ORDER BY year_month) AS DECIMAL(38,2)) AS lag_1, CAST(lag(rev, 12) OVER (ORDER BY year_month) AS DECIMAL(38,2)) AS lag_12 FROM (SELECT strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS rev FROM done GROUP BY 1)
