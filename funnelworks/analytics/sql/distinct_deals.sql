-- Each won id once per close month and channel group, with its mean value.
SELECT opportunity_id, month, channel_group, avg(ltv) AS ltv
FROM won_pairs
WHERE opportunity_id IS NOT NULL
GROUP BY ALL
