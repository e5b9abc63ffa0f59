-- Each current sale's size band by amount.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, amount, CASE WHEN amount IS NULL THEN 'sin monto' WHEN amount >= 500000 THEN 'grande' WHEN amount >= 50000 THEN 'mediana' ELSE 'chica' END AS band FROM cur
