-- Accounts of the same company: same place, and names equal or one character apart, directly or through others.
WITH RECURSIVE cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, a AS (
    SELECT DISTINCT customer_id,
           regexp_replace(translate(lower(customer_name), 'áéíóúüñ', 'aeiouun'), '[^\p{L}\p{N}]', '', 'g') AS name,
           regexp_replace(translate(lower(region), 'áéíóúüñ', 'aeiouun'), '[^\p{L}\p{N}]', '', 'g') AS region,
           regexp_replace(translate(lower(city), 'áéíóúüñ', 'aeiouun'), '[^\p{L}\p{N}]', '', 'g') AS city
    FROM customer_accounts
)
, matches AS (
    SELECT x.customer_id AS a, y.customer_id AS b FROM a x JOIN a y ON x.region = y.region AND x.city = y.city
    WHERE x.name <> '' AND y.name <> '' AND x.city <> '' AND (x.name = y.name OR (
        length(x.name) >= 8 AND length(y.name) >= 8 AND abs(length(x.name) - length(y.name)) <= 1 AND levenshtein(x.name, y.name) <= 1))
)
, reached AS (
    SELECT customer_id AS a, customer_id AS b FROM a
    UNION SELECT r.a, m.b FROM reached r JOIN matches m ON m.a = r.b
)
, c AS (SELECT a AS customer_id, min(b) AS company_id FROM reached GROUP BY 1)
, revenue AS (SELECT customer_id, sum(amount) AS revenue FROM cur WHERE lower(rtrim(status)) = 'completada' GROUP BY 1)
SELECT customer_id, company_id, count(*) OVER w AS accounts,
       CAST(coalesce(sum(revenue) OVER w, 0) AS DECIMAL(38,2)) AS company_revenue
FROM c LEFT JOIN revenue USING (customer_id) WINDOW w AS (PARTITION BY company_id)
