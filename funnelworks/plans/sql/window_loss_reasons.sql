-- Each window's losses per reason group, times the number of texts in the group.
WITH losses AS (
    SELECT start_date, is_default, loss_reason_group, count(*) AS losses
    FROM window_closings
    WHERE is_lost
    GROUP BY ALL
),
texts AS (SELECT reason_group, count(*) AS texts FROM dim_reason GROUP BY ALL)
SELECT *, losses * coalesce(texts, 1) AS closed_lost
FROM losses LEFT JOIN texts ON reason_group = loss_reason_group
