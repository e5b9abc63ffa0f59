-- Monthly revenue next to the same month a year earlier.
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
    SELECT year_month, (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(f AS DATE) AND CAST(l AS DATE)) AS revenue,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(f - INTERVAL 1 YEAR AS DATE) AND CAST(last_day(CAST(f - INTERVAL 1 YEAR AS DATE)) AS DATE)) AS revenue_last_year
    FROM months
)
SELECT year_month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(revenue_last_year AS DECIMAL(38,2)) AS revenue_last_year
FROM v WHERE coalesce(revenue, revenue_last_year) IS NOT NULL ORDER BY year_month
