-- Each source text with its group.
SELECT DISTINCT source_channel AS channel_key, channel_group
FROM deal_rows
WHERE source_channel IS NOT NULL
