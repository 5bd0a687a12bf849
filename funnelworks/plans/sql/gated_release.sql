-- Two tries to release the warehouse of the later extract, with limits of 1% and 20%.
WITH first_try AS (
    SELECT
        1 AS limit_pct, metric, live.value AS live_value, candidate.value AS candidate_value,
        CASE metric
            WHEN 'held_exceeds_set' THEN candidate_value = 0
            WHEN 'opp_start_lt_created' THEN true
            ELSE 100 * abs(candidate_value - live_value) <= abs(live_value)
        END AS passed,
        if(bool_and(passed) OVER (), candidate_value, live_value) AS served_value
    FROM release_figures(opportunities => opportunities) AS live
        JOIN release_figures(opportunities => opportunities_later) AS candidate USING (metric)
)
SELECT * FROM first_try
UNION ALL
SELECT
    20, metric, served_value, candidate_value,
    if(metric IN ('held_exceeds_set', 'opp_start_lt_created'), passed,
        5 * abs(candidate_value - served_value) <= abs(served_value)) AS passed_now,
    if(bool_and(passed_now) OVER (), candidate_value, served_value)
FROM first_try
