-- The rows and the main total of each view under each reporting window.
WITH readings (view_name, start_date, amount) AS (
    SELECT 'funnel_monthly', unnest((SELECT list(start_date) FROM report_windows)), closed_won
    FROM funnel_monthly
    UNION ALL
    SELECT unnest(['period_funnel', 'period_spend_cac']), start_date, unnest([closed_won, wins])
    FROM window_figures WHERE period_name IS NULL
    UNION ALL
    SELECT 'period_wins_by_source', start_date, count(*)
    FROM window_closings WHERE is_won GROUP BY start_date, source_channel
    UNION ALL
    SELECT 'period_loss_reasons', start_date, closed_lost FROM window_loss_reasons
),
expected AS (
    SELECT start_date, unnest([
        'funnel_monthly', 'period_funnel', 'period_wins_by_source', 'period_loss_reasons',
        'period_spend_cac']) AS view_name
    FROM report_windows
)
SELECT
    view_name, start_date AS window_start, count(readings.view_name) AS row_count,
    coalesce(sum(amount), 0)::BIGINT AS total
FROM expected LEFT JOIN readings USING (view_name, start_date)
GROUP BY ALL
