-- Trend cards for 2024: YTD revenue, YTD growth, month-on-month and year-on-year ratios.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), daily AS (
    SELECT sale_date AS d, sum(CASE WHEN ok THEN amount END) AS rev
    FROM cur WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1
)
, v AS (
    SELECT (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(DATE '2024-01-01' AS DATE) AND CAST(DATE '2024-12-31' AS DATE)) AS revenue,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(DATE '2023-01-01' AS DATE) AND CAST(DATE '2023-12-31' AS DATE)) AS ly,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(DATE '2023-12-01' AS DATE) AND CAST(DATE '2023-12-31' AS DATE)) AS prev
)
SELECT CAST(revenue AS DECIMAL(38,2)) AS revenue_ytd,
       CAST(CASE WHEN revenue IS NULL AND ly IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(ly, 0) END AS DOUBLE) / NULLIF(CAST(ly AS DOUBLE), 0) AS ytd_growth,
       CAST(CASE WHEN revenue IS NULL AND prev IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(prev, 0) END AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) AS mom_ratio,
       CAST(CASE WHEN revenue IS NULL AND ly IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(ly, 0) END AS DOUBLE) / NULLIF(CAST(ly AS DOUBLE), 0) AS yoy_ratio
FROM v
