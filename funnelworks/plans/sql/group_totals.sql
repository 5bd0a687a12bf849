-- The rows and the main total of each keyword group in each relation that shows groups.
WITH grouped (relation, group_name, amount) AS (
    SELECT 'funnel_daily', channel_group, demos_held FROM funnel_daily
    UNION ALL SELECT 'funnel_monthly', channel_group, demos_held FROM funnel_monthly
    UNION ALL SELECT 'period_wins_by_source', channel_group, wins FROM period_wins_by_source
    UNION ALL SELECT 'cac_ltv', channel_group, wins FROM cac_ltv
    UNION ALL SELECT 'period_loss_reasons', loss_reason_group, closed_lost FROM period_loss_reasons
    UNION ALL SELECT 'dim_channel', channel_group, NULL FROM dim_channel
    UNION ALL SELECT 'dim_reason', reason_group, NULL FROM dim_reason
    UNION ALL SELECT 'fact_opportunity', loss_reason_group, NULL FROM fact_opportunity
)
SELECT relation, group_name, count(*) AS row_count, sum(amount)::BIGINT AS total
FROM grouped
GROUP BY ALL
