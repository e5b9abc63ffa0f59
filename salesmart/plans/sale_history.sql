-- Every version of each sale, when it held, and the columns that differ from the version before.
WITH v AS (SELECT DISTINCT * FROM sale_facts)
SELECT sale_id, sale_date, customer_id, product_id, agent_id, zone, quantity, unit_price, discount, amount, payment_type, status,
       CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
           CASE WHEN agent_id IS DISTINCT FROM lag(agent_id) OVER w THEN 'agent_id' END,
           CASE WHEN amount IS DISTINCT FROM lag(amount) OVER w THEN 'amount' END,
           CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 'customer_id' END,
           CASE WHEN discount IS DISTINCT FROM lag(discount) OVER w THEN 'discount' END,
           CASE WHEN payment_type IS DISTINCT FROM lag(payment_type) OVER w THEN 'payment_type' END,
           CASE WHEN product_id IS DISTINCT FROM lag(product_id) OVER w THEN 'product_id' END,
           CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER w THEN 'quantity' END,
           CASE WHEN sale_date IS DISTINCT FROM lag(sale_date) OVER w THEN 'sale_date' END,
           CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 'status' END,
           CASE WHEN unit_price IS DISTINCT FROM lag(unit_price) OVER w THEN 'unit_price' END,
           CASE WHEN zone IS DISTINCT FROM lag(zone) OVER w THEN 'zone' END], lambda x: x IS NOT NULL) END AS changed
FROM v
WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at)
