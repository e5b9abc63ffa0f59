-- The two buyers with the most completed revenue in each customer region, ties kept.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
c AS (SELECT DISTINCT customer_id, region FROM customer_accounts),
r AS (SELECT c.region, d.customer_id, sum(d.amount) AS rev FROM done d JOIN c ON d.customer_id = c.customer_id GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY rev DESC) AS INTEGER) AS rank FROM r)
SELECT region, customer_id, CAST(rev AS DECIMAL(38,2)) AS revenue, rank FROM k WHERE rank <= 2
