-- Pairs of wins and leads against each spend row of their month.
SELECT
    month, channel_group, count(*) AS wins, avg(ltv) AS avg_ltv_12m,
    total_spend AS total_spend_month, total_spend::DOUBLE / count(*) AS naive_cac
FROM won_pairs LEFT JOIN monthly_spend ON month_date = month
GROUP BY month, channel_group, total_spend
