-- Per customer segment: mean completed amount per row and mean completed value per buyer.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
c AS (SELECT DISTINCT customer_id, segment FROM customer_accounts),
v AS (SELECT customer_id, sum(amount) AS value, sum(amount) AS s, count(amount) AS n FROM done GROUP BY 1)
SELECT c.segment, CAST(sum(v.s) AS DOUBLE) / sum(v.n) AS avg_amount, avg(CAST(v.value AS DOUBLE)) AS avg_customer_value
FROM v JOIN c ON v.customer_id = c.customer_id GROUP BY 1
