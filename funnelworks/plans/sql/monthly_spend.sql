-- Each pair of lines of the two sheets with the same month, and each line without a partner.
WITH paired AS (
    SELECT
        month AS month_date,
        coalesce(COLUMNS(['advertising', 'outbound_sales_team', 'inbound_sales_team']), 0)
    FROM stg_advertising
    FULL JOIN stg_compensation USING (month)
)
SELECT *, (advertising + outbound_comp + inbound_comp)::DECIMAL(14, 2) AS total_spend
FROM paired AS amounts (month_date, advertising, outbound_comp, inbound_comp)
