-- The moves between each pair of stages.
SELECT
    stage_name AS from_stage,
    next_stage AS to_stage,
    count(*) AS moves,
    count(DISTINCT opportunity_id) AS opportunities,
    count(*) / sum(count(*)) OVER (PARTITION BY stage_name) AS share,
    avg(epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS avg_days
FROM stage_spells
WHERE ended_by = 'stage_change'
GROUP BY stage_name, next_stage
