-- The ten product names with the most completed revenue, ties at the cut kept.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT p.product_name, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s JOIN product_catalog p ON s.product_id = p.product_id GROUP BY 1
    HAVING sum(CASE WHEN s.ok THEN s.amount END) IS NOT NULL
), r AS (
    SELECT product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
           CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
    FROM m
)
SELECT * FROM r WHERE revenue_rank <= 10 ORDER BY revenue_rank, product_name
