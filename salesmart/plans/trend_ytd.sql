-- Year-to-date completed revenue by month number for 2024 next to 2023.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), daily AS (
    SELECT sale_date AS d, sum(CASE WHEN ok THEN amount END) AS rev
    FROM cur WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1
)
, months AS (SELECT m AS month FROM range(1, 13) t(m)),
v AS (
    SELECT month,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(make_date(2024, 1, 1) AS DATE) AND CAST(last_day(make_date(2024, month, 1)) AS DATE)) AS revenue_ytd,
           (SELECT sum(rev) FROM daily WHERE d BETWEEN CAST(make_date(2023, 1, 1) AS DATE) AND CAST(last_day(make_date(2023, month, 1)) AS DATE)) AS revenue_ytd_last_year
    FROM months
)
SELECT CAST(month AS INTEGER) AS month, CAST(revenue_ytd AS DECIMAL(38,2)) AS revenue_ytd,
       CAST(revenue_ytd_last_year AS DECIMAL(38,2)) AS revenue_ytd_last_year
FROM v WHERE coalesce(revenue_ytd, revenue_ytd_last_year) IS NOT NULL ORDER BY month
