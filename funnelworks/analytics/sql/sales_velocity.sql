-- Value per day of sales cycle, by start quarter and channel group.
WITH worth AS (SELECT opportunity_id, avg(ltv) AS ltv FROM won_pairs GROUP BY ALL),
factors AS (
    SELECT
        date_trunc('quarter', opp_start_date)::DATE AS quarter,
        channel_group,
        count(*) AS opportunities,
        avg(is_won::INT) FILTER (is_won OR is_lost) AS win_rate,
        avg(ltv) FILTER (is_won) AS avg_deal_value,
        avg(close_date - opp_start_date) FILTER (is_won AND close_date >= opp_start_date)
            AS avg_cycle_days
    FROM deal_rows
    LEFT JOIN worth ON worth.opportunity_id IS NOT DISTINCT FROM deal_rows.opportunity_id
    WHERE opp_start_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, opportunities * win_rate * avg_deal_value / nullif(avg_cycle_days, 0) AS velocity
FROM factors
