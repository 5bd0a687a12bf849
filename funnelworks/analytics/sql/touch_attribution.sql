-- Wins credited by first touch, last touch and equal shares.
WITH wins AS (
    SELECT opportunity_id, min(close_date) AS won_on
    FROM deal_rows
    WHERE is_won AND opportunity_id IS NOT NULL AND close_date IS NOT NULL
    GROUP BY opportunity_id
),
deal_touches AS (
    SELECT DISTINCT converted_opportunity_id, touched_at, touch_id, channel_group
    FROM sourced_touches JOIN fact_lead USING (lead_id)
),
credits AS (
    SELECT
        month_of(won_on) AS month,
        coalesce(channel_group, 'UNATTRIBUTED') AS channel_group,
        row_number() OVER (PARTITION BY opportunity_id ORDER BY touched_at, touch_id) AS step,
        count(*) OVER (PARTITION BY opportunity_id) AS steps
    FROM wins
    LEFT JOIN deal_touches
        ON converted_opportunity_id = opportunity_id AND touched_at::DATE <= won_on
)
SELECT
    month, channel_group, count(*) FILTER (step = 1) AS first_touch_wins,
    count(*) FILTER (step = steps) AS last_touch_wins, sum(1 / steps) AS linear_wins
FROM credits
GROUP BY ALL
