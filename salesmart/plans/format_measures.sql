-- Per category: completed revenue as Argentine display text.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT p.category, '$ ' || format('{:t.}', CAST(round(sum(d.amount), 0) AS BIGINT)) AS revenue
FROM done d JOIN product_catalog p ON d.product_id = p.product_id GROUP BY 1
