-- Each current sale with its month key, line value and completed flag.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, sale_date, strftime(sale_date, '%Y-%m') AS year_month, CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_value, amount, ok AS completed FROM cur
