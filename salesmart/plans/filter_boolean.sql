-- Completed sales above 100,000, or any sale stored with zone Sur or Oeste.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT sale_id, zone, amount, status FROM cur WHERE (ok AND amount > 100000) OR zone IN ('Sur', 'Oeste')
