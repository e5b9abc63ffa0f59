-- To-date, previous-month and last-year revenue with changes per calendar month.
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
, months AS (
    SELECT year_month, min(date) AS f, max(date) AS l FROM cal GROUP BY 1
), v AS (
    SELECT year_month,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(f AS DATE) AND CAST(l AS DATE)) AS revenue,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('year', l) AS DATE) AND CAST(l AS DATE)) AS revenue_ytd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('quarter', l) AS DATE) AND CAST(l AS DATE)) AS revenue_qtd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('month', l) AS DATE) AND CAST(l AS DATE)) AS revenue_mtd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(f - INTERVAL 1 MONTH AS DATE) AND CAST(last_day(CAST(f - INTERVAL 1 MONTH AS DATE)) AS DATE)) AS revenue_prev_month,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(f - INTERVAL 1 YEAR AS DATE) AND CAST(last_day(CAST(f - INTERVAL 1 YEAR AS DATE)) AS DATE)) AS revenue_last_year,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(date_trunc('year', CAST(l - INTERVAL 1 YEAR AS DATE)) AS DATE) AND CAST(last_day(CAST(l - INTERVAL 1 YEAR AS DATE)) AS DATE)) AS revenue_ytd_last_year
    FROM months
), x AS (
    SELECT year_month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(revenue_ytd AS DECIMAL(38,2)) AS revenue_ytd,
           CAST(revenue_qtd AS DECIMAL(38,2)) AS revenue_qtd, CAST(revenue_mtd AS DECIMAL(38,2)) AS revenue_mtd,
           CAST(revenue_prev_month AS DECIMAL(38,2)) AS revenue_prev_month,
           CAST(revenue_last_year AS DECIMAL(38,2)) AS revenue_last_year,
           CAST(revenue_ytd_last_year AS DECIMAL(38,2)) AS revenue_ytd_last_year,
           CAST(CASE WHEN revenue IS NULL AND revenue_prev_month IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(revenue_prev_month, 0) END AS DECIMAL(38,2)) AS mom_change,
           CAST(CASE WHEN revenue IS NULL AND revenue_prev_month IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(revenue_prev_month, 0) END AS DOUBLE) / NULLIF(CAST(revenue_prev_month AS DOUBLE), 0) AS mom_ratio,
           CAST(CASE WHEN revenue IS NULL AND revenue_last_year IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(revenue_last_year, 0) END AS DECIMAL(38,2)) AS yoy_change,
           CAST(CASE WHEN revenue IS NULL AND revenue_last_year IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(revenue_last_year, 0) END AS DOUBLE) / NULLIF(CAST(revenue_last_year AS DOUBLE), 0) AS yoy_ratio,
           CAST(CASE WHEN revenue_ytd IS NULL AND revenue_ytd_last_year IS NULL THEN NULL ELSE coalesce(revenue_ytd, 0) - coalesce(revenue_ytd_last_year, 0) END AS DOUBLE) / NULLIF(CAST(revenue_ytd_last_year AS DOUBLE), 0) AS ytd_growth
    FROM v
)
SELECT * FROM x
WHERE coalesce(revenue, revenue_ytd, revenue_qtd, revenue_mtd, revenue_prev_month, revenue_last_year,
               revenue_ytd_last_year, mom_change, yoy_change) IS NOT NULL
ORDER BY year_month
