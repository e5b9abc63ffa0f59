-- Load summary: completed revenue, rows, mean ticket, revenue before and from 2024-01-01.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), s AS (
    SELECT * FROM cur WHERE status = 'Completada'
)
SELECT CAST(round(sum(amount), 0) AS BIGINT) AS revenue,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(round(avg(amount), 0) AS BIGINT) AS avg_ticket,
       CAST(round(sum(CASE WHEN sale_date < DATE '2024-01-01' THEN amount END), 0) AS BIGINT) AS revenue_before,
       CAST(round(sum(CASE WHEN sale_date >= DATE '2024-01-01' THEN amount END), 0) AS BIGINT) AS revenue_from
FROM s
