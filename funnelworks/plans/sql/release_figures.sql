-- The figures that a release is judged by.
SELECT
    unnest(['leads', 'opps', 'demos_set', 'demos_held', 'closed_won', 'closed_lost', 'wins',
        'total_spend']) AS metric,
    unnest([
        coalesce(figure, 0)::DECIMAL(24, 2) FOR figure
        IN [leads, opps, demos_set, demos_held, closed_won, closed_lost, wins, total_spend]
    ]) AS value
FROM window_figures
WHERE is_default
UNION ALL
SELECT check_name, offending_rows FROM qa_report WHERE check_name <> 'rows_time_but_no_demo'
