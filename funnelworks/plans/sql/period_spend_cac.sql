-- Spend per win in the reporting window.
SELECT total_spend, wins, naive_cac FROM window_figures WHERE is_default
