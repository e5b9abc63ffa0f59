-- 2024 monthly and year-to-date completed revenue next to 2023.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), s AS (
    SELECT * FROM cur WHERE lower(rtrim(status)) = 'completada'
), m AS (
    SELECT year(sale_date) AS y, month(sale_date) AS m, sum(amount) AS rev
    FROM s WHERE year(sale_date) IN (2023, 2024) GROUP BY 1, 2
), a AS (
    SELECT *, sum(rev) OVER (PARTITION BY y ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
    FROM m
)
SELECT CAST(c.m AS INTEGER) AS month,
       CAST(round(c.rev, 0) AS BIGINT) AS revenue_current,
       CAST(round(p.rev, 0) AS BIGINT) AS revenue_prior,
       round((c.rev - p.rev) / NULLIF(p.rev, 0) * 100, 2) AS month_growth_pct,
       CAST(round(c.ytd, 0) AS BIGINT) AS ytd_current,
       CAST(round(p.ytd, 0) AS BIGINT) AS ytd_prior,
       round((c.ytd - p.ytd) / NULLIF(p.ytd, 0) * 100, 2) AS ytd_growth_pct
FROM a c LEFT JOIN a p ON c.m = p.m AND p.y = 2023
WHERE c.y = 2024 ORDER BY month
