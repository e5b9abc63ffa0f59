-- Completed revenue, transactions and revenue share per payment type, spellings folded.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, s AS (SELECT *, lower(rtrim(payment_type)) AS k FROM cur WHERE ok)
, spell AS (
    SELECT k, payment_type, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, payment_type) AS rn
    FROM s GROUP BY k, payment_type
), t AS (
    SELECT k, sum(amount) AS revenue, count(*) AS transactions FROM s GROUP BY k
)
SELECT sp.payment_type, CAST(t.revenue AS DECIMAL(38,2)) AS revenue, CAST(t.transactions AS BIGINT) AS transactions,
       CAST(t.revenue AS DOUBLE) / NULLIF(CAST(sum(t.revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM t LEFT JOIN spell sp ON t.k IS NOT DISTINCT FROM sp.k AND sp.rn = 1
ORDER BY t.revenue DESC NULLS LAST, sp.payment_type
