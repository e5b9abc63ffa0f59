-- Each current sale's ISO week, weekday with Monday 0, and weekend flag.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, CAST(week(sale_date) AS INTEGER) AS iso_week, CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday, CASE WHEN isodow(sale_date) >= 6 THEN 1 ELSE 0 END AS is_weekend FROM cur
