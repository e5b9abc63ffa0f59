-- Each completed sale with its product's unit cost and line cost.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT d.sale_id, p.unit_cost, CAST(d.quantity * p.unit_cost AS DECIMAL(38,2)) AS line_cost FROM done d LEFT JOIN product_catalog p ON d.product_id = p.product_id
