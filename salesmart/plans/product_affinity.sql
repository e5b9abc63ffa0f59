-- Per pair of products: customers of each and of both, and the lift over chance.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, b AS (
    SELECT DISTINCT customer_id, product_id FROM cur
    WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL
      AND product_id IN (SELECT product_id FROM product_catalog)
)
, n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
, both_of AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers_both
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, na.n AS customers_a, nb.n AS customers_b, customers_both,
       CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM both_of JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
