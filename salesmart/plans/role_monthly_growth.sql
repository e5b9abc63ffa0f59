-- The monthly growth analysis as seen by each report role.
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
), s AS (
    SELECT * FROM vis WHERE ok AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), m AS (
    SELECT role_name, strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS rev, count(*) AS transactions,
           count(DISTINCT customer_id) AS unique_customers, avg(amount) AS avg_amount
    FROM s GROUP BY 1, 2
), l AS (
    SELECT *, lag(rev, 1) OVER (PARTITION BY role_name ORDER BY year_month) AS p1,
              lag(rev, 12) OVER (PARTITION BY role_name ORDER BY year_month) AS p12
    FROM m
)
SELECT role_name, year_month,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre',
        'Octubre','Noviembre','Diciembre'][CAST(substr(year_month, 6, 2) AS INTEGER)] AS month_name,
       CAST(substr(year_month, 1, 4) AS INTEGER) AS year,
       CAST(round(rev, 0) AS BIGINT) AS revenue, CAST(transactions AS BIGINT) AS transactions,
       CAST(unique_customers AS BIGINT) AS unique_customers, CAST(round(avg_amount, 0) AS BIGINT) AS avg_ticket,
       CAST(round(p1, 0) AS BIGINT) AS prev_month_revenue,
       round((rev - p1) / NULLIF(p1, 0) * 100, 2) AS mom_pct,
       round((rev - p12) / NULLIF(p12, 0) * 100, 2) AS yoy_pct
FROM l ORDER BY role_name, year_month
