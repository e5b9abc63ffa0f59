-- Months whose completed revenue beats the mean month.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT year_month, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM (
    SELECT strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS revenue FROM done GROUP BY 1) m
WHERE revenue > (SELECT avg(revenue) FROM (SELECT sum(amount) AS revenue FROM done GROUP BY strftime(sale_date, '%Y-%m')))
