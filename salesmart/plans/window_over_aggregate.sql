-- Completed revenue per customer segment next to the total of the segment sums.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
c AS (SELECT DISTINCT customer_id, segment FROM customer_accounts)
SELECT c.segment, CAST(sum(d.amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(sum(d.amount)) OVER () AS DECIMAL(38,2)) AS total_revenue
FROM done d JOIN c ON d.customer_id = c.customer_id GROUP BY 1
