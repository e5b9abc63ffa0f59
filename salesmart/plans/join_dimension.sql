-- Completed sales joined to their product and calendar day.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT d.sale_id, p.category, ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(d.sale_date)] AS month_name
FROM done d JOIN product_catalog p ON d.product_id = p.product_id
WHERE d.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
