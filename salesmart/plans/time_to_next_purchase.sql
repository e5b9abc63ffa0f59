-- Per segment: the share of purchases followed by another within so many days, open ones counted while watched.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, d AS (SELECT DISTINCT customer_id, sale_date FROM cur WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL)
, n AS (SELECT *, lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS following FROM d)
, c AS (
    SELECT segment, coalesce(following, (SELECT max(sale_date) FROM d)) - sale_date AS days, following IS NOT NULL AS back
    FROM n LEFT JOIN (SELECT DISTINCT customer_id, segment FROM customer_accounts) USING (customer_id)
)
, e AS (SELECT segment, days, count(*) AS returned FROM c WHERE back GROUP BY 1, 2)
, r AS (
    SELECT e.segment, e.days, e.returned, count(*) AS at_risk
    FROM e JOIN c ON c.segment IS NOT DISTINCT FROM e.segment AND c.days >= e.days GROUP BY 1, 2, 3
)
SELECT segment, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY segment ORDER BY days) AS share_returned
FROM r
