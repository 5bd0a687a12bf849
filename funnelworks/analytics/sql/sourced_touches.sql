-- Each marketing touch of a lead once, with its channel group.
WITH touches AS (
    SELECT DISTINCT lead_id, touched_at, touch_id, label(source_text) AS source FROM lead_touches
)
SELECT *, channel_of(source) AS channel_group
FROM touches
WHERE lead_id IS NOT NULL AND source IS NOT NULL
