-- Each category's share of completed revenue.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT category, CAST(rev AS DECIMAL(38,2)) AS revenue, CAST(rev AS DOUBLE) / NULLIF(CAST(sum(rev) OVER () AS DOUBLE), 0) AS share
FROM (SELECT p.category, sum(d.amount) AS rev FROM done d JOIN product_catalog p ON d.product_id = p.product_id GROUP BY 1)
