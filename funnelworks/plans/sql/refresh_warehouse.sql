-- The number of rows in each relation of the warehouse.
SELECT *
FROM (VALUES
    ('stg_leads', 'table', (SELECT count(*) FROM stg_leads)),
    ('stg_opportunities', 'table', (SELECT count(*) FROM stg_opportunities)),
    ('stg_advertising', 'table', (SELECT count(*) FROM stg_advertising)),
    ('stg_compensation', 'table', (SELECT count(*) FROM stg_compensation)),
    ('typed_leads', 'table', (SELECT count(*) FROM typed_leads)),
    ('typed_opportunities', 'table', (SELECT count(*) FROM typed_opportunities)),
    ('monthly_spend', 'table', (SELECT count(*) FROM monthly_spend)),
    ('dim_channel', 'table', (SELECT count(*) FROM dim_channel)),
    ('dim_reason', 'table', (SELECT count(*) FROM dim_reason)),
    ('fact_lead', 'table', (SELECT count(*) FROM fact_lead)),
    ('fact_opportunity', 'table', (SELECT count(*) FROM fact_opportunity)),
    ('fact_spend', 'table', (SELECT count(*) FROM monthly_spend)),
    ('funnel_daily', 'table', (SELECT count(*) FROM funnel_daily)),
    ('cac_ltv', 'table', (SELECT count(*) FROM cac_ltv)),
    ('funnel_monthly', 'view', (SELECT count(*) FROM funnel_monthly)),
    ('period_funnel', 'view', (SELECT count(*) FROM period_funnel)),
    ('period_wins_by_source', 'view', (SELECT count(*) FROM period_wins_by_source)),
    ('period_loss_reasons', 'view', (SELECT count(*) FROM period_loss_reasons)),
    ('period_spend_cac', 'view', (SELECT count(*) FROM period_spend_cac))
) AS relations (relation, kind, row_count)
