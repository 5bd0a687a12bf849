-- The funnel of each named period.
SELECT period_name, leads, opps, demos_set, demos_held, closed_won, closed_lost, win_rate_from_demo
FROM window_figures
WHERE period_name IS NOT NULL
