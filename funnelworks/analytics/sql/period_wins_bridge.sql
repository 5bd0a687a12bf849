-- The change in wins against the half year before, by volume, mix and rate.
WITH channels AS (
    SELECT
        channel_group,
        count(*) FILTER (NOT is_default) AS opps_before,
        count(*) FILTER (is_default) AS opps,
        count(*) FILTER (is_won AND NOT is_default) AS wins_before,
        count(*) FILTER (is_won AND is_default) AS wins
    FROM deal_rows JOIN report_windows ON opp_start_date BETWEEN start_date AND end_date
    GROUP BY channel_group
),
factors AS (
    SELECT
        *,
        sum(opps_before) OVER () AS volume_before,
        sum(opps) OVER () AS volume,
        if(opps_before = 0, 0, opps_before / volume_before) AS share_before,
        if(opps = 0, 0, opps / volume) AS share,
        coalesce(
            wins_before / nullif(opps_before, 0),
            sum(wins_before) OVER () / nullif(volume_before, 0),
            0) AS rate_before,
        if(opps = 0, 0, wins / opps) AS rate
    FROM channels
)
SELECT
    channel_group, opps_before, opps, wins_before, wins,
    (volume - volume_before) * share_before * rate_before AS volume_effect,
    volume * (share - share_before) * rate_before AS mix_effect,
    volume * share * (rate - rate_before) AS rate_effect
FROM factors
