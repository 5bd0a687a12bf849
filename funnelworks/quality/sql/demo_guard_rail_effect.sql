-- Monthly demo counts with and without the guard rails.
SELECT
    month_of(opp_start_date) AS month,
    channel_group,
    count(*) FILTER (is_set) AS demos_set,
    count(*) FILTER (is_held) AS demos_held,
    count(demo_set_date) AS unguarded_set,
    count(demo_held_date) AS unguarded_held,
    unguarded_held > unguarded_set AS unguarded_violation,
    count(*) FILTER (demo_held <> is_held) AS flag_conflicts
FROM deal_rows
GROUP BY month, channel_group
