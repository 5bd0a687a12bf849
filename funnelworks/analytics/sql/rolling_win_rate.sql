-- Each funnel day with the two spans of 28 days that lead up to it.
SELECT
    today.dt,
    today.channel_group,
    sum(past.opp_created) FILTER (today.dt - past.dt < 28)::BIGINT AS opp_created_28d,
    sum(past.demos_held) FILTER (today.dt - past.dt < 28)::BIGINT AS demos_held_28d,
    sum(past.closed_won) FILTER (today.dt - past.dt < 28)::BIGINT AS closed_won_28d,
    closed_won_28d / nullif(demos_held_28d, 0) AS win_rate_28d,
    sum(past.closed_won) FILTER (today.dt - past.dt >= 28)
        / nullif(sum(past.demos_held) FILTER (today.dt - past.dt >= 28), 0) AS prior_win_rate_28d
FROM funnel_daily AS today
JOIN funnel_daily AS past
    ON past.channel_group IS NOT DISTINCT FROM today.channel_group
    AND today.dt - past.dt BETWEEN 0 AND 55
GROUP BY today.dt, today.channel_group
