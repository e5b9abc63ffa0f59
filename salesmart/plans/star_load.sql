-- The published sales fact: each sale's newest version with its status flags.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT *, lower(rtrim(status)) = 'completada' AS is_completed, lower(rtrim(status)) = 'anulada' AS is_cancelled
FROM cur
