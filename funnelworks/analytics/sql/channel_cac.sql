-- Tagged spend against the deals of the same month and channel group.
WITH tagged AS (
    SELECT month_label(month) AS month, label(source_text) AS source, money(amount) AS amount
    FROM expenses_by_channel
),
entries AS (
    SELECT month, channel_of(source) AS channel_group, coalesce(amount, 0) AS amount FROM tagged
    UNION ALL BY NAME
    SELECT * FROM distinct_deals
)
SELECT
    month, channel_group, sum(amount)::DECIMAL(24, 2) AS spend, count(ltv) AS wins,
    avg(ltv) AS avg_ltv_12m, spend::DOUBLE / nullif(wins, 0) AS cac,
    avg_ltv_12m / nullif(cac, 0) AS ltv_to_cac
FROM entries
WHERE month IS NOT NULL
GROUP BY month, channel_group
