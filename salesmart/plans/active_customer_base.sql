-- Per month: revenue of twelve months, customers active in three, those joining and those lapsing.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, s AS (SELECT customer_id, amount, CAST(date_trunc('month', sale_date) AS DATE) AS m FROM cur WHERE lower(rtrim(status)) = 'completada')
, months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM s)
, act AS (
    SELECT DISTINCT months.m, s.customer_id FROM months
    JOIN s ON s.m BETWEEN months.m - INTERVAL 2 MONTH AND months.m AND s.customer_id IS NOT NULL
)
SELECT strftime(m, '%Y-%m') AS year_month,
       CAST((SELECT coalesce(sum(amount), 0) FROM s WHERE s.m BETWEEN months.m - INTERVAL 11 MONTH AND months.m) AS DECIMAL(38,2)) AS revenue_12m,
       (SELECT count(*) FROM act a WHERE a.m = months.m) AS active,
       (SELECT count(*) FROM act a WHERE a.m = months.m AND NOT EXISTS (
           SELECT 1 FROM act b WHERE b.customer_id = a.customer_id AND b.m = a.m - INTERVAL 1 MONTH)) AS joined,
       (SELECT count(*) FROM act a WHERE a.m = months.m - INTERVAL 1 MONTH AND NOT EXISTS (
           SELECT 1 FROM act b WHERE b.customer_id = a.customer_id AND b.m = a.m + INTERVAL 1 MONTH)) AS lapsed
FROM months ORDER BY 1
