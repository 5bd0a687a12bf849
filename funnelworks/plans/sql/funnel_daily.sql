-- The funnel per start day and channel group.
SELECT
    opp_start_date AS dt,
    channel_group,
    count(*) AS opp_created,
    count(*) FILTER (is_set) AS demos_set,
    count(*) FILTER (is_held) AS demos_held,
    count(*) FILTER (is_won) AS closed_won,
    count(*) FILTER (is_lost) AS closed_lost
FROM deal_rows
GROUP BY ALL
