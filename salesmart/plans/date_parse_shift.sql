-- Each current sale's export day and a due date 30 days after the sale.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, CAST(loaded_at AS DATE) AS export_day, CAST(sale_date + INTERVAL 30 DAY AS DATE) AS due_date FROM cur
