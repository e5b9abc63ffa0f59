-- Current sales with quantity 5..19 in months 2024-01..2024-06.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, quantity, sale_date FROM cur WHERE quantity BETWEEN 5 AND 19 AND strftime(sale_date, '%Y-%m') BETWEEN '2024-01' AND '2024-06'
