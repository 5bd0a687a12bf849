-- Each run of saves in one stage, with the change that ended it.
WITH saves AS (
    SELECT DISTINCT opportunity_id, changed_at, change_id, is_deleted, stage_name
    FROM deal_versions
    WHERE change_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id) AS step,
        row_number() OVER (
            PARTITION BY opportunity_id, is_deleted, stage_name ORDER BY changed_at, change_id
        ) AS step_in_stage
    FROM saves
),
runs AS (
    SELECT
        opportunity_id, stage_name, min(changed_at) AS valid_from, count(*) AS saves,
        max(step) + 1 AS step
    FROM numbered
    WHERE NOT is_deleted
    GROUP BY opportunity_id, stage_name, numbered.step - step_in_stage
)
SELECT
    opportunity_id,
    row_number() OVER (PARTITION BY opportunity_id ORDER BY step)::INT AS spell_no,
    runs.stage_name,
    valid_from,
    ending.changed_at AS valid_to,
    saves,
    CASE WHEN is_deleted THEN 'deletion' WHEN NOT is_deleted THEN 'stage_change' END AS ended_by,
    ending.stage_name AS next_stage
FROM runs LEFT JOIN numbered AS ending USING (opportunity_id, step)
