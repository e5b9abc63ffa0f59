-- Per category: completed revenue and the sum of quantity times unit cost.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT p.category, CAST(sum(d.amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(d.quantity * p.unit_cost) AS DECIMAL(38,2)) AS cost FROM done d JOIN product_catalog p ON d.product_id = p.product_id GROUP BY 1
