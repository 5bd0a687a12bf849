-- Every deal's state on every Monday, and what changed between two Mondays in each open stage.
WITH mondays AS (
    SELECT unnest(range(DATE '2024-09-30', DATE '2025-01-07', INTERVAL 7 DAYS))::DATE AS monday
),
versions AS (
    SELECT opportunity_id, max(stage_name) AS stage_name, false AS is_deleted
    FROM opportunities WHERE opportunity_id IS NOT NULL GROUP BY opportunity_id
    UNION ALL BY NAME
    SELECT opportunity_id, stage_name, is_deleted, changed_at, change_id FROM opportunity_changes
),
states AS (
    SELECT
        monday, opportunity_id, label(stage_name) AS stage,
        CASE WHEN stage = 'CLOSED WON' THEN 'won' WHEN stage LIKE 'CLOSED LOST%' THEN 'lost'
            ELSE 'open' END AS outcome
    FROM mondays
        JOIN versions ON changed_at IS NULL OR changed_at < monday AND monday > '2024-09-30'
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY monday, opportunity_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
),
sides AS (
    SELECT
        if(step > 0, here.monday, here.monday - 7) AS week_start, here.stage, step > 0 AS at_start,
        there.outcome AS other, here.stage IS DISTINCT FROM there.stage AS moved
    FROM (SELECT *, unnest([7, -7]) AS step FROM states WHERE outcome = 'open') AS here
        LEFT JOIN states AS there
        ON there.opportunity_id = here.opportunity_id AND there.monday = here.monday + step
)
SELECT
    week_start,
    stage AS stage_name,
    count(*) FILTER (at_start) AS opening,
    count(*) FILTER (NOT at_start AND other IS NULL) AS added,
    count(*) FILTER (NOT at_start AND other IS NOT NULL AND moved) AS moved_in,
    count(*) FILTER (at_start AND other = 'open' AND moved) AS moved_out,
    count(*) FILTER (at_start AND other = 'won') AS won,
    count(*) FILTER (at_start AND other = 'lost') AS lost,
    count(*) FILTER (at_start AND other IS NULL) AS deleted,
    count(*) FILTER (NOT at_start) AS closing
FROM sides
WHERE week_start BETWEEN '2024-09-30' AND '2024-12-30'
GROUP BY ALL
