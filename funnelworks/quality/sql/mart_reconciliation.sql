-- Each mart's total beside the fact rows behind it.
WITH closed AS (SELECT * FROM window_closings WHERE is_default),
totals (mart, reported, fact_total) AS (VALUES
    ('funnel_daily', (SELECT sum(opp_created) FROM funnel_daily), (SELECT count(*) FROM deal_rows)),
    ('funnel_monthly', (SELECT sum(closed_won) FROM funnel_monthly),
        (SELECT count(*) FROM deal_rows WHERE is_won)),
    ('cac_ltv', (SELECT sum(wins) FROM cac_ltv), (SELECT count(*) FROM deal_rows WHERE is_won)),
    ('period_funnel', (SELECT closed_won FROM period_funnel),
        (SELECT count(*) FROM closed WHERE is_won)),
    ('period_wins_by_source', (SELECT sum(wins) FROM period_wins_by_source),
        (SELECT count(*) FROM closed WHERE is_won)),
    ('period_spend_cac', (SELECT wins FROM period_spend_cac),
        (SELECT count(*) FROM closed WHERE is_won)),
    ('period_loss_reasons', (SELECT sum(closed_lost) FROM period_loss_reasons),
        (SELECT count(*) FROM closed WHERE is_lost))
)
SELECT
    mart, coalesce(reported, 0)::BIGINT AS mart_total, fact_total,
    mart_total - fact_total AS difference
FROM totals
