-- The days from start to close.
WITH cycles AS (
    SELECT channel_group, if(is_won, 'won', 'lost') AS outcome, close_date - opp_start_date AS days
    FROM deal_rows
    WHERE is_won OR is_lost
)
SELECT
    channel_group, outcome, count(*) AS opportunities, avg(days) AS avg_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    max(days)::INT AS max_days
FROM cycles
WHERE days >= 0
GROUP BY ALL
