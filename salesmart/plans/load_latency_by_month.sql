-- Per sale month: current sales, sales first exported after their sale day, mean and longest delay.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, f AS (SELECT sale_id, min(loaded_at) AS first_load FROM sale_facts GROUP BY 1)
, d AS (
    SELECT strftime(c.sale_date, '%Y-%m') AS year_month,
           CAST(CAST(f.first_load AS DATE) - c.sale_date AS INTEGER) AS delay
    FROM cur c JOIN f ON c.sale_id = f.sale_id
)
SELECT year_month, CAST(count(*) AS BIGINT) AS sales, CAST(count(CASE WHEN delay >= 1 THEN 1 END) AS BIGINT) AS late_sales,
       CAST(avg(delay) AS DOUBLE) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d WHERE year_month BETWEEN '2023-01' AND '2024-12' GROUP BY 1 ORDER BY 1
