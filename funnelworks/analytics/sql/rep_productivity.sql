-- Each rep's monthly touches, leads and won leads.
WITH touches AS (
    SELECT DISTINCT *, lead_id IN (SELECT lead_id FROM lead_outcomes WHERE is_won) AS won
    FROM lead_touches
    WHERE rep_id IS NOT NULL
),
reps AS (
    SELECT
        rep_id,
        month_of(touched_at) AS month,
        count(*) AS touches,
        count(*) FILTER (label(touch_type) = 'CALL') AS calls,
        count(*) FILTER (label(touch_type) = 'MEETING') AS meetings,
        count(DISTINCT lead_id) AS leads_worked,
        count(DISTINCT lead_id) FILTER (won) AS leads_won
    FROM touches
    GROUP BY ALL
)
SELECT
    *,
    leads_won / nullif(leads_worked, 0) AS win_rate,
    rank() OVER (PARTITION BY month ORDER BY leads_won DESC)::INT AS month_rank
FROM reps
