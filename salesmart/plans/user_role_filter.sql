-- Each user's defined roles and the sales visible under their union.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, roles AS (
    SELECT * FROM (VALUES ('Metropolitana', 'metropolitana'), ('Centro', 'centro'), ('Norte', 'noroeste'),
                          ('Norte', 'noreste'), ('Sur y Oeste', 'sur'), ('Sur y Oeste', 'oeste'),
                          ('Gerencia General', NULL)) t(role_name, zone_key)
), g AS (
    SELECT DISTINCT lower(trim(m.user_login)) AS user_login, d.role_name
    FROM role_members m LEFT JOIN (SELECT DISTINCT role_name FROM roles) d
      ON lower(trim(m.role_name)) = lower(d.role_name)
), users AS (
    SELECT user_login, list_sort(list(DISTINCT role_name) FILTER (WHERE role_name IS NOT NULL)) AS roles,
           bool_or(role_name = 'Gerencia General') AS sees_all
    FROM g GROUP BY 1
), vis AS (
    SELECT u.user_login, s.* FROM users u JOIN cur s ON u.sees_all
    UNION ALL
    SELECT DISTINCT ON (u.user_login, s.sale_id) u.user_login, s.*
    FROM users u JOIN g ON g.user_login = u.user_login JOIN roles r ON r.role_name = g.role_name
    JOIN cur s ON lower(rtrim(s.zone)) = r.zone_key
    WHERE NOT coalesce(u.sees_all, false)
), agg AS (
    SELECT user_login, count(*) AS visible_rows, sum(CASE WHEN ok THEN amount END) AS revenue,
           sum(CASE WHEN ok THEN 1 END) AS transactions
    FROM vis GROUP BY 1
)
SELECT u.user_login, coalesce(u.roles, []) AS roles, CAST(coalesce(a.visible_rows, 0) AS BIGINT) AS visible_rows,
       CAST(a.revenue AS DECIMAL(38,2)) AS revenue, CAST(a.transactions AS BIGINT) AS transactions
FROM users u LEFT JOIN agg a ON u.user_login = a.user_login ORDER BY 1
