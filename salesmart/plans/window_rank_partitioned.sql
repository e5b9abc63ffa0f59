-- Products ranked by completed revenue within their category.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT p.category, r.product_id, CAST(r.rev AS DECIMAL(38,2)) AS revenue, CAST(rank() OVER (PARTITION BY p.category ORDER BY r.rev DESC) AS INTEGER) AS rank
FROM (SELECT product_id, sum(amount) AS rev FROM done GROUP BY 1) r JOIN product_catalog p ON r.product_id = p.product_id
