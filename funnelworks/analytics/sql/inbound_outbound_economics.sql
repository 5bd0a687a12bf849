-- Each team's spend against its deals.
WITH entries AS (
    SELECT * FROM expense_cells
    UNION ALL BY NAME
    SELECT month, if(channel_group = 'OUTBOUND', 'outbound', 'inbound') AS team, ltv
    FROM distinct_deals
),
teams AS (
    SELECT DISTINCT month, unnest(['inbound', 'outbound']) AS team
    FROM entries WHERE month IS NOT NULL
)
SELECT
    month, team, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS spend, count(ltv) AS wins,
    avg(ltv) AS avg_ltv_12m, spend::DOUBLE / nullif(wins, 0) AS cac,
    avg_ltv_12m / nullif(cac, 0) AS ltv_to_cac
FROM teams LEFT JOIN entries USING (month, team)
GROUP BY month, team
