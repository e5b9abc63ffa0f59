-- Current sales with one spelling per label, and the reasons to set a sale aside.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, labels(kind, label) AS (VALUES
    ('status', 'Completada'), ('status', 'Anulada'), ('status', 'Pendiente'),
    ('zone', 'Metropolitana'), ('zone', 'Centro'), ('zone', 'Noroeste'), ('zone', 'Noreste'), ('zone', 'Sur'), ('zone', 'Oeste'),
    ('payment_type', 'Transferencia bancaria'), ('payment_type', 'Tarjeta de débito'), ('payment_type', 'Tarjeta de crédito'),
    ('payment_type', 'Cheque diferido'), ('payment_type', 'Efectivo'))
SELECT c.sale_id, c.sale_date, c.customer_id, c.product_id, c.agent_id, coalesce(z.label, c.zone) AS zone,
       c.quantity, c.unit_price, c.discount, c.amount, coalesce(p.label, c.payment_type) AS payment_type,
       coalesce(s.label, c.status) AS status, c.loaded_at,
       list_filter([
           CASE WHEN c.agent_id NOT IN (SELECT agent_id FROM sales_agents) THEN 'agent' END,
           CASE WHEN c.sale_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'calendar' END,
           CASE WHEN c.customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 'customer' END,
           CASE WHEN c.payment_type IS NOT NULL AND p.label IS NULL THEN 'payment_type' END,
           CASE WHEN c.product_id NOT IN (SELECT product_id FROM product_catalog) THEN 'product' END,
           CASE WHEN c.status IS NOT NULL AND s.label IS NULL THEN 'status' END,
           CASE WHEN c.zone IS NOT NULL AND z.label IS NULL THEN 'zone' END], lambda x: x IS NOT NULL) AS reasons
FROM cur c
LEFT JOIN labels s ON s.kind = 'status' AND lower(s.label) = lower(rtrim(c.status))
LEFT JOIN labels z ON z.kind = 'zone' AND lower(z.label) = lower(rtrim(c.zone))
LEFT JOIN labels p ON p.kind = 'payment_type' AND lower(p.label) = lower(rtrim(c.payment_type))
