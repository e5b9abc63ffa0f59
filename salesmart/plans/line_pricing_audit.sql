-- Current sales whose unit price or amount cannot come from the pricing rule.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, b AS (
    SELECT s.sale_id, s.quantity, p.list_price, s.discount, s.unit_price, s.amount,
           p.list_price * (1 - s.discount) AS base
    FROM cur s JOIN product_catalog p ON s.product_id = p.product_id
    WHERE s.quantity IS NOT NULL AND s.amount IS NOT NULL
)
SELECT sale_id, 'unit_price' AS "check", quantity, list_price, discount, unit_price, amount FROM b
WHERE unit_price < round(base * 0.95, 2) - 0.01 OR unit_price > round(base * 1.05, 2) + 0.01
UNION ALL
SELECT sale_id, 'amount', quantity, list_price, discount, unit_price, amount FROM b
WHERE abs(amount - unit_price * quantity) > 0.005 * quantity + 0.005
ORDER BY 1, 2
