-- Spend, wins and value of each named period.
WITH figures AS (
    SELECT
        period_name, total_spend, wins, naive_cac,
        (SELECT avg(ltv) FROM won_pairs WHERE close_date BETWEEN start_date AND end_date)
            AS avg_ltv_12m
    FROM window_figures
    WHERE period_name IS NOT NULL
)
SELECT *, avg_ltv_12m / nullif(naive_cac, 0) AS ltv_to_cac FROM figures
