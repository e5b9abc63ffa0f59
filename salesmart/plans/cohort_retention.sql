-- Retention of the 2023-01..2023-09 first-purchase cohorts over offsets 0..11.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), s AS (
    SELECT * FROM cur WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL
), f AS (
    SELECT customer_id, min(sale_date) AS first, strftime(min(sale_date), '%Y-%m') AS cohort
    FROM s GROUP BY 1
), sz AS (
    SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1
), act AS (
    SELECT s.customer_id, f.cohort,
           CAST(12 * (year(s.sale_date) - year(f.first)) + month(s.sale_date) - month(f.first)
                - CASE WHEN day(s.sale_date) < day(f.first) THEN 1 ELSE 0 END AS INTEGER) AS month_offset
    FROM s JOIN f ON s.customer_id = f.customer_id
), cells AS (
    SELECT a.cohort, CAST(sz.cohort_size AS BIGINT) AS cohort_size, a.month_offset,
           CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_customers,
           round(count(DISTINCT a.customer_id) / sz.cohort_size * 100, 1) AS retention_pct
    FROM act a JOIN sz ON a.cohort = sz.cohort
    GROUP BY a.cohort, sz.cohort_size, a.month_offset
)
SELECT cohort, cohort_size, month_offset, active_customers, retention_pct FROM cells WHERE cohort BETWEEN '2023-01' AND '2023-09' AND month_offset BETWEEN 0 AND 11
ORDER BY cohort, month_offset
