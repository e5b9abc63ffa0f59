-- Rows, revenue and transactions visible to each report role.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, roles AS (
    SELECT * FROM (VALUES ('Metropolitana', 'metropolitana'), ('Centro', 'centro'), ('Norte', 'noroeste'),
                          ('Norte', 'noreste'), ('Sur y Oeste', 'sur'), ('Sur y Oeste', 'oeste')) t(role_name, zone_key)
), vis AS (
    SELECT r.role_name, s.* FROM cur s JOIN roles r ON lower(rtrim(s.zone)) = r.zone_key
    UNION ALL
    SELECT 'Gerencia General', s.* FROM cur s
)
SELECT role_name, CAST(count(*) AS BIGINT) AS visible_rows,
       CAST(sum(CASE WHEN ok THEN amount END) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(CASE WHEN ok THEN 1 END) AS BIGINT) AS transactions
FROM vis GROUP BY 1 ORDER BY 1
