-- The funnel and its accounts at five grains, per channel group and in total.
WITH grains AS (
    SELECT *, unnest(['week', 'month', 'quarter', 'year', 'all']) AS grain FROM deal_rows
),
periods AS (
    SELECT *, date_trunc(nullif(grain, 'all'), opp_start_date)::DATE AS period_start FROM grains
)
SELECT
    grain,
    period_start,
    grouping(channel_group) = 1 AS all_channels,
    channel_group,
    count(*) AS opp_created,
    count(*) FILTER (is_set) AS demos_set,
    count(*) FILTER (is_held) AS demos_held,
    count(*) FILTER (is_won) AS closed_won,
    count(*) FILTER (is_lost) AS closed_lost,
    count(DISTINCT account_id) AS accounts,
    closed_won / nullif(demos_held, 0) AS win_rate_from_demo
FROM periods
GROUP BY grain, period_start, ROLLUP (channel_group)
