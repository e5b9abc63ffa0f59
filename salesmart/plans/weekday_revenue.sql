-- Completed revenue, transactions and mean ticket per weekday over the calendar, Monday first.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday,
           ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(sale_date)] AS weekday_name,
           sum(CASE WHEN ok THEN amount END) AS revenue, sum(CASE WHEN ok THEN 1 END) AS transactions
    FROM cur WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
)
SELECT weekday, weekday_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(transactions AS BIGINT) AS transactions,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS avg_ticket
FROM m WHERE coalesce(revenue, transactions) IS NOT NULL ORDER BY weekday
