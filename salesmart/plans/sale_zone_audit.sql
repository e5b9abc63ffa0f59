-- Current sales of known agents whose stored zone is not the agent's zone.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT s.sale_id, s.agent_id, s.zone AS sale_zone, a.zone AS agent_zone
FROM cur s JOIN sales_agents a ON s.agent_id = a.agent_id
WHERE s.zone IS DISTINCT FROM a.zone ORDER BY 1
