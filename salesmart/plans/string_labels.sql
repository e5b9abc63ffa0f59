-- Each current sale's quarter label and year-quarter label.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, 'Q' || quarter(sale_date) AS quarter_label, year(sale_date) || '-Q' || quarter(sale_date) AS year_quarter FROM cur
