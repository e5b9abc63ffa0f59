-- Orders in which at least 5% of the customers first bought product groups.
WITH RECURSIVE cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, f AS (
    SELECT customer_id, category || '/' || subcategory AS grp, min(sale_date) AS day FROM cur JOIN product_catalog USING (product_id)
    WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL GROUP BY 1, 2
)
, n AS (SELECT count(DISTINCT customer_id) AS everyone FROM f)
, s AS (
    SELECT grp AS sequence, 1 AS length, list(struct_pack(c := customer_id, d := day)) AS who FROM f GROUP BY 1
    UNION ALL
    SELECT sequence || ' > ' || f.grp, length + 1, list(struct_pack(c := f.customer_id, d := f.day))
    FROM (SELECT sequence, length, unnest(who) AS w FROM s) x JOIN f ON f.customer_id = x.w.c AND f.day > x.w.d
    GROUP BY sequence, length, f.grp HAVING 20 * count(*) >= (SELECT everyone FROM n)
)
SELECT sequence, length, len(who) AS customers, len(who) / (SELECT everyone FROM n) AS share FROM s
WHERE length > 1
