-- The monthly funnel figures that differ before and after the changes.
WITH both_funnels AS (
    SELECT *, false AS changed FROM funnel_daily
    UNION ALL
    SELECT *, true FROM incremental_funnel_daily
),
figures AS (
    UNPIVOT both_funnels ON opp_created, demos_set, demos_held, closed_won, closed_lost
    INTO NAME metric VALUE amount
),
compared AS (
    SELECT
        month_of(dt) AS month, channel_group, metric,
        sum(if(changed, 0, amount))::BIGINT AS reported,
        sum(if(changed, amount, 0))::BIGINT AS restated
    FROM figures
    GROUP BY ALL
)
SELECT *, restated - reported AS delta FROM compared WHERE restated <> reported
