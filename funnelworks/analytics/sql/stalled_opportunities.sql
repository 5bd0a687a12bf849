-- The open spells that at the end of 2024 had outlasted nine in ten finished ones of their stage.
WITH spells AS (
    SELECT *, year(valid_from) = 1 AS at_least, if(at_least, '2024-09-30', valid_from) AS since
    FROM stage_spells(deal_versions => versions_since_extract)
),
norms AS (
    SELECT stage_name, quantile_cont(valid_to::DATE - since::DATE, 0.9) AS usual_limit_days
    FROM spells
    WHERE ended_by = 'stage_change' AND valid_to < '2025-01-01' AND NOT at_least
        AND stage_name <> 'CLOSED WON' AND NOT starts_with(stage_name, 'CLOSED LOST')
    GROUP BY stage_name
)
SELECT
    stage_name, opportunity_id, since, (DATE '2024-12-31' - since::DATE)::INT AS days_in_stage,
    at_least, usual_limit_days
FROM spells JOIN norms USING (stage_name)
WHERE (valid_to < '2025-01-01') IS NOT TRUE AND days_in_stage > usual_limit_days
