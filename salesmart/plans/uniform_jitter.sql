-- Product prices times a repeatable factor in [0.95, 1.05) and dates shifted 0..1460 days from 2019-01-01.
WITH u AS (
    SELECT product_id, list_price,
           CAST(('0x' || substr(md5('42|price|' || product_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u_price,
           CAST(('0x' || substr(md5('42|days|' || product_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u_days
    FROM product_catalog
)
SELECT product_id, list_price, 0.95 + u_price * 0.1 AS price_factor,
       round(CAST(list_price AS DOUBLE) * (0.95 + u_price * 0.1), 2) AS jittered_price,
       CAST(floor(u_days * 1461) AS INTEGER) AS offset_days,
       CAST(DATE '2019-01-01' + CAST(floor(u_days * 1461) AS INTEGER) AS DATE) AS jittered_date
FROM u ORDER BY product_id
