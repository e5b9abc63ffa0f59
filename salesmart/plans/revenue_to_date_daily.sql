-- Daily revenue with year-, quarter- and month-to-date totals and last year's.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), cal AS (
    SELECT CAST(d AS DATE) AS date, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
           strftime(d, '%Y-%m') AS year_month
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), daily AS (
    SELECT sale_date AS d, sum(CASE WHEN ok THEN amount END) AS rev
    FROM cur WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1
)
, v AS (
    SELECT date,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date AS DATE) AND CAST(date AS DATE)) AS revenue,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('year', date) AS DATE) AND CAST(date AS DATE)) AS revenue_ytd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('quarter', date) AS DATE) AND CAST(date AS DATE)) AS revenue_qtd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('month', date) AS DATE) AND CAST(date AS DATE)) AS revenue_mtd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date - INTERVAL 1 YEAR AS DATE) AND CAST(date - INTERVAL 1 YEAR AS DATE)) AS revenue_last_year,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('year', CAST(date - INTERVAL 1 YEAR AS DATE)) AS DATE) AND CAST(date - INTERVAL 1 YEAR AS DATE)) AS revenue_ytd_last_year
    FROM cal
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(revenue_ytd AS DECIMAL(38,2)) AS revenue_ytd,
       CAST(revenue_qtd AS DECIMAL(38,2)) AS revenue_qtd, CAST(revenue_mtd AS DECIMAL(38,2)) AS revenue_mtd,
       CAST(revenue_last_year AS DECIMAL(38,2)) AS revenue_last_year,
       CAST(revenue_ytd_last_year AS DECIMAL(38,2)) AS revenue_ytd_last_year
FROM v
WHERE coalesce(revenue, revenue_ytd, revenue_qtd, revenue_mtd, revenue_last_year, revenue_ytd_last_year) IS NOT NULL
ORDER BY date
