-- The five buyers with the most completed revenue, ties kept.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
k AS (SELECT customer_id, sum(amount) AS rev, CAST(rank() OVER (ORDER BY sum(amount) DESC) AS INTEGER) AS rank
           FROM done WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, CAST(rev AS DECIMAL(38,2)) AS revenue, rank FROM k WHERE rank <= 5
