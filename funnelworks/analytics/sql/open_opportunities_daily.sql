-- The deals that are open at the end of each day of the reporting window.
WITH days AS (
    SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS dt
    FROM report_windows WHERE is_default
)
SELECT
    dt, channel_group, count(*) AS open_opportunities, avg(dt - opp_start_date) AS avg_age_days,
    count(*) FILTER (dt - opp_start_date > 90) AS older_than_90_days
FROM days JOIN deal_rows ON opp_start_date <= dt
WHERE NOT (is_won OR is_lost) OR close_date > dt
GROUP BY ALL
