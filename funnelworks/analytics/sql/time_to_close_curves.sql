-- The estimated shares of won, lost and open deals at each age at which one closed.
WITH observed AS (
    SELECT
        channel_group,
        is_won AND close_date <= '2024-09-30' AS seen_won,
        is_lost AND close_date <= '2024-09-30' AS seen_lost,
        (if(seen_won OR seen_lost, close_date, '2024-09-30') - opp_start_date)::INT AS age_days
    FROM deal_rows
    WHERE age_days >= 0 AND NOT ((is_won OR is_lost) AND close_date IS NULL)
),
ages AS (
    SELECT
        channel_group,
        age_days,
        (SELECT count(*) FROM observed AS other
            WHERE other.channel_group IS NOT DISTINCT FROM observed.channel_group
                AND other.age_days >= observed.age_days) AS at_risk,
        count(*) FILTER (seen_won) AS won,
        count(*) FILTER (seen_lost) AS lost
    FROM observed
    WHERE seen_won OR seen_lost
    GROUP BY channel_group, age_days
),
survival AS (
    SELECT
        *,
        coalesce(product(1 - (won + lost) / at_risk) OVER (
            by_age ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 1) AS open_before
    FROM ages
    WINDOW by_age AS (PARTITION BY channel_group ORDER BY age_days)
)
SELECT
    * EXCLUDE open_before,
    sum(open_before * won / at_risk) OVER so_far AS won_share,
    sum(open_before * lost / at_risk) OVER so_far AS lost_share,
    1 - won_share - lost_share AS open_share
FROM survival
WINDOW so_far AS (PARTITION BY channel_group ORDER BY age_days)
