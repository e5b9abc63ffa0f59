-- Monthly completed revenue, rows, buyers and ticket with change against 1 and 12 rows back.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), s AS (
    SELECT * FROM cur
    WHERE lower(rtrim(status)) = 'completada'
      AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), m AS (
    SELECT strftime(sale_date, '%Y-%m') AS year_month,
           sum(amount) AS rev, count(*) AS transactions,
           count(DISTINCT customer_id) AS unique_customers, avg(amount) AS avg_amount
    FROM s GROUP BY 1
), l AS (
    SELECT *, lag(rev, 1) OVER (ORDER BY year_month) AS p1,
              lag(rev, 12) OVER (ORDER BY year_month) AS p12
    FROM m
)
SELECT year_month,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre',
        'Octubre','Noviembre','Diciembre'][CAST(substr(year_month, 6, 2) AS INTEGER)] AS month_name,
       CAST(substr(year_month, 1, 4) AS INTEGER) AS year,
       CAST(round(rev, 0) AS BIGINT) AS revenue,
       CAST(transactions AS BIGINT) AS transactions,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(round(avg_amount, 0) AS BIGINT) AS avg_ticket,
       CAST(round(p1, 0) AS BIGINT) AS prev_month_revenue,
       round((rev - p1) / NULLIF(p1, 0) * 100, 2) AS mom_pct,
       round((rev - p12) / NULLIF(p12, 0) * 100, 2) AS yoy_pct
FROM l ORDER BY year_month
