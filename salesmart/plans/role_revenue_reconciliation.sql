-- Filtered roles plus unassigned zones against the unrestricted role's revenue.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, t AS (
    SELECT sum(CASE WHEN ok AND lower(rtrim(zone)) IN ('metropolitana', 'centro', 'noroeste', 'noreste', 'sur', 'oeste')
                    THEN amount END) AS filtered_revenue,
           sum(CASE WHEN ok AND (zone IS NULL OR lower(rtrim(zone)) NOT IN
                    ('metropolitana', 'centro', 'noroeste', 'noreste', 'sur', 'oeste')) THEN amount END) AS unassigned_revenue,
           sum(CASE WHEN ok THEN amount END) AS unrestricted_revenue
    FROM cur
)
SELECT CAST(filtered_revenue AS DECIMAL(38,2)) AS filtered_revenue, CAST(unassigned_revenue AS DECIMAL(38,2)) AS unassigned_revenue,
       CAST(unrestricted_revenue AS DECIMAL(38,2)) AS unrestricted_revenue,
       coalesce(filtered_revenue, 0) + coalesce(unassigned_revenue, 0) = coalesce(unrestricted_revenue, 0) AS balanced
FROM t
