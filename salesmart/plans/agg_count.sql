-- Per month of current sales: rows, rows with a customer, rows with an amount.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT strftime(sale_date, '%Y-%m') AS year_month, count(*) AS rows, count(customer_id) AS with_customer, count(amount) AS with_amount FROM cur GROUP BY 1
