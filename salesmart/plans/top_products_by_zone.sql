-- The three products with the most completed revenue in each agent zone, ties kept.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT a.zone, p.product_id, p.product_name, sum(s.amount) AS revenue, sum(s.quantity) AS units
    FROM cur s JOIN sales_agents a ON s.agent_id = a.agent_id JOIN product_catalog p ON s.product_id = p.product_id
    WHERE s.ok GROUP BY 1, 2, 3
), r AS (
    SELECT *, rank() OVER (PARTITION BY zone ORDER BY revenue DESC) AS zone_rank FROM m
)
SELECT zone, product_id, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(zone_rank AS INTEGER) AS zone_rank
FROM r WHERE zone_rank <= 3 ORDER BY zone, zone_rank, product_id
