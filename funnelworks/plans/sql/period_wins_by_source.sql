-- The wins of the reporting window per source text.
SELECT channel_group, source_channel, count(*) AS wins
FROM window_closings
WHERE is_default AND is_won
GROUP BY ALL
