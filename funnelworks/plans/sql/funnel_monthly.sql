-- The daily funnel added up per month.
SELECT month_of(dt) AS month, channel_group, sum(COLUMNS(* EXCLUDE (dt, channel_group)))::BIGINT
FROM funnel_daily
GROUP BY ALL
