-- The funnel of the reporting window.
SELECT leads, opps, demos_set, demos_held, closed_won, closed_lost, win_rate_from_demo
FROM window_figures
WHERE is_default
