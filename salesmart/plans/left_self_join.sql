-- Completed revenue of each 2024 month next to the same month of 2023.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
m AS (SELECT year(sale_date) AS y, month(sale_date) AS m, sum(amount) AS rev FROM done GROUP BY 1, 2)
SELECT CAST(c.m AS INTEGER) AS month, CAST(c.rev AS DECIMAL(38,2)) AS revenue_2024, CAST(p.rev AS DECIMAL(38,2)) AS revenue_2023
FROM m c LEFT JOIN m p ON c.m = p.m AND p.y = 2023 WHERE c.y = 2024
