-- Share of each agent's current sales that were cancelled.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT a.agent_name, a.zone, sum(CASE WHEN s.ok THEN s.amount END) AS revenue,
           sum(CASE WHEN s.ok THEN 1 END) AS transactions,
           sum(CASE WHEN s.cancelled THEN 1 END) AS n_cancel, count(*) AS n_rows
    FROM cur s JOIN sales_agents a ON s.agent_id = a.agent_id
    GROUP BY 1, 2
), x AS (
    SELECT agent_name, zone, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(transactions AS BIGINT) AS transactions,
           CAST(n_cancel AS DOUBLE) / NULLIF(CAST(n_rows AS DOUBLE), 0) AS cancellation_rate
    FROM m
)
SELECT * FROM x WHERE coalesce(revenue, transactions, cancellation_rate) IS NOT NULL ORDER BY agent_name
