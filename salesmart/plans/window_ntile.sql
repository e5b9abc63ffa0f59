-- Buyers in four value buckets, 1 highest, ties broken by customer id.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok)
SELECT customer_id, value, CAST(ntile(4) OVER (ORDER BY value DESC, customer_id) AS INTEGER) AS bucket
FROM (SELECT customer_id, CAST(round(sum(amount), 0) AS BIGINT) AS value FROM done WHERE customer_id IS NOT NULL GROUP BY 1)
