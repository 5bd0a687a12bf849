-- Deliveries, changes and findings per day of change.
WITH delivered AS (
    SELECT *, count(*) AS copies FROM deal_versions WHERE change_id IS NOT NULL GROUP BY ALL
)
SELECT
    changed_at::DATE AS dt,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS changes,
    count(*) FILTER (is_deleted) AS deletions,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
    count(demo_held_date) FILTER (NOT is_deleted AND NOT is_held) AS rows_time_but_no_demo,
    count(*) FILTER (NOT is_deleted AND opp_start_date < created_date) AS opp_start_lt_created
FROM delivered
GROUP BY dt
