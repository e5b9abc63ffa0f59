-- Per month, completed revenue as known at the month's close versus now, and late sales.
WITH v AS (
    SELECT DISTINCT * FROM sale_facts
), months AS (
    SELECT strftime(CAST(m AS DATE), '%Y-%m') AS year_month, CAST(m AS DATE) AS first_day,
           CAST(CAST(m AS DATE) + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS close
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), at_close AS (
    SELECT mo.year_month, sum(CASE WHEN lower(rtrim(x.status)) = 'completada' THEN x.amount END) AS revenue_at_close
    FROM months mo JOIN (
        SELECT v.*, mo2.year_month AS ym
        FROM v JOIN months mo2 ON v.loaded_at < mo2.close
        QUALIFY row_number() OVER (PARTITION BY mo2.year_month, v.sale_id ORDER BY v.loaded_at DESC) = 1
    ) x ON x.ym = mo.year_month AND strftime(x.sale_date, '%Y-%m') = mo.year_month
    GROUP BY 1
), cur AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), firsts AS (
    SELECT sale_id, min(loaded_at) AS first_load FROM v GROUP BY 1
), now AS (
    SELECT mo.year_month,
           sum(CASE WHEN lower(rtrim(c.status)) = 'completada' THEN c.amount END) AS revenue_now,
           count(CASE WHEN f.first_load >= mo.close THEN 1 END) AS late_sales
    FROM cur c JOIN firsts f ON c.sale_id = f.sale_id
    JOIN months mo ON strftime(c.sale_date, '%Y-%m') = mo.year_month
    GROUP BY 1
)
SELECT n.year_month, CAST(a.revenue_at_close AS DECIMAL(38,2)) AS revenue_at_close,
       CAST(n.revenue_now AS DECIMAL(38,2)) AS revenue_now,
       CAST(coalesce(n.revenue_now, 0) - coalesce(a.revenue_at_close, 0) AS DECIMAL(38,2)) AS difference,
       CAST(n.late_sales AS BIGINT) AS late_sales
FROM now n LEFT JOIN at_close a ON n.year_month = a.year_month
ORDER BY n.year_month
