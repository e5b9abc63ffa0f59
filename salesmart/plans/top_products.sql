-- Three best products per category by completed revenue, with units, margin, share and buyers.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), s AS (
    SELECT * FROM cur WHERE lower(rtrim(status)) = 'completada'
), p AS (
    SELECT pc.product_id, pc.product_name, pc.category, pc.subcategory,
           sum(s.amount) AS rev, sum(s.quantity) AS units,
           sum(s.quantity * pc.unit_cost) AS cost,
           count(DISTINCT s.customer_id) AS unique_customers
    FROM s JOIN product_catalog pc ON s.product_id = pc.product_id
    GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, rank() OVER (PARTITION BY category ORDER BY rev DESC) AS category_rank,
           rev / NULLIF(sum(rev) OVER (), 0) * 100 AS share
    FROM p
)
SELECT category, product_id, product_name AS product, subcategory,
       CAST(round(rev, 0) AS BIGINT) AS revenue, CAST(units AS BIGINT) AS units,
       round((rev - cost) / NULLIF(rev, 0) * 100, 1) AS margin_pct,
       round(share, 2) AS share_pct,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(category_rank AS INTEGER) AS category_rank
FROM r WHERE category_rank <= 3
ORDER BY category, category_rank, product_id
