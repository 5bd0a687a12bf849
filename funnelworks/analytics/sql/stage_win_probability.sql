-- The chance of a win from each open stage, by following walks until they have died out.
WITH RECURSIVE stages AS (
    SELECT stage_name, count(*) FILTER (ended_by IS NULL) AS open_opportunities
    FROM stage_spells
    WHERE (stage_name = 'CLOSED WON' OR starts_with(stage_name, 'CLOSED LOST')) IS NOT TRUE
    GROUP BY stage_name
),
open_moves AS (
    SELECT * FROM stage_transitions SEMI JOIN stages ON from_stage IS NOT DISTINCT FROM stage_name
),
walks (origin, place, chance, steps) AS (
    SELECT stage_name, stage_name, 1::DOUBLE, 0 FROM stages
    UNION ALL
    SELECT origin, to_stage, sum(chance * share), steps + 1
    FROM walks JOIN open_moves ON place IS NOT DISTINCT FROM from_stage
    WHERE chance > 1e-16 AND steps < 2000
    GROUP BY origin, to_stage, steps
)
SELECT
    stage_name,
    coalesce(sum(chance) FILTER (place = 'CLOSED WON'), 0) AS win_probability,
    open_opportunities,
    open_opportunities * win_probability AS expected_wins
FROM stages JOIN walks ON origin IS NOT DISTINCT FROM stage_name
GROUP BY stage_name, open_opportunities
