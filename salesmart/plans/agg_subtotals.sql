-- Completed revenue by category and subcategory with rollup subtotals.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT p.category, p.subcategory, CAST(grouping(p.category, p.subcategory) AS INTEGER) AS level, CAST(sum(d.amount) AS DECIMAL(38,2)) AS revenue
FROM done d JOIN product_catalog p ON d.product_id = p.product_id GROUP BY ROLLUP (p.category, p.subcategory)
