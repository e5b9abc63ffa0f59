-- Every agent's months against the revenue that their usual share of all sales gives.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, s AS (
    SELECT agent_id, strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS revenue FROM cur SEMI JOIN sales_agents USING (agent_id)
    WHERE lower(rtrim(status)) = 'completada' AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1, 2
)
, t AS (SELECT year_month, sum(revenue) AS total FROM s GROUP BY 1 HAVING sum(revenue) > 0)
, c AS (
    SELECT agent_id, year_month, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(total AS DOUBLE) AS total,
           CAST(coalesce(revenue, 0) AS DOUBLE) / CAST(total AS DOUBLE) AS share
    FROM sales_agents CROSS JOIN t LEFT JOIN s USING (agent_id, year_month)
)
, u AS (SELECT *, median(share) OVER (PARTITION BY agent_id) AS usual FROM c)
, v AS (SELECT *, median(abs(share - usual)) OVER (PARTITION BY agent_id) AS spread FROM u)
SELECT agent_id, year_month, revenue, usual * total AS expected_revenue, (share - usual) / nullif(spread, 0) AS score,
       coalesce(abs((share - usual) / nullif(spread, 0)) > 5, false) AS unusual
FROM v
