-- Demos held against demos set in each of the three funnels.
WITH checked (grain, demos_set, demos_held) AS (
    SELECT 'daily', demos_set, demos_held FROM funnel_daily
    UNION ALL
    SELECT 'monthly', demos_set, demos_held FROM funnel_monthly
    UNION ALL
    SELECT 'period', demos_set, demos_held FROM period_funnel
)
SELECT
    grain,
    count(checked.grain) AS rows_checked,
    count(*) FILTER (demos_held > demos_set) AS violations,
    coalesce(sum(demos_set), 0)::BIGINT AS demos_set,
    coalesce(sum(demos_held), 0)::BIGINT AS demos_held
FROM unnest(['daily', 'monthly', 'period']) AS grains (grain) LEFT JOIN checked USING (grain)
GROUP BY grain
