-- Current sales whose discount is not the volume tier for their quantity.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, x AS (
    SELECT sale_id, quantity, discount,
           CAST(CASE WHEN quantity >= 20 THEN 0.15 WHEN quantity >= 10 THEN 0.10 WHEN quantity >= 5 THEN 0.05
                     ELSE 0 END AS DECIMAL(5,2)) AS expected_discount
    FROM cur WHERE quantity IS NOT NULL
)
SELECT * FROM x WHERE discount IS DISTINCT FROM expected_discount ORDER BY sale_id
