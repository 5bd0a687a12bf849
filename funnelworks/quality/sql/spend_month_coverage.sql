-- The sheets, the spend fact and the wins, month by month.
WITH span AS (SELECT min(month) AS earliest, max(month) AS latest FROM expense_cells),
months AS (
    SELECT unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS first_day FROM span
    UNION
    SELECT month_of(close_date) FROM deal_rows WHERE is_won AND close_date IS NOT NULL
)
SELECT
    first_day AS month,
    (SELECT count(*) FROM stg_advertising AS s WHERE s.month = first_day) AS advertising_rows,
    (SELECT count(*) FROM stg_compensation AS s WHERE s.month = first_day) AS compensation_rows,
    (SELECT count(*) FROM expense_cells AS s WHERE s.month = first_day AND amount IS NULL)
        AS null_amounts,
    (SELECT spend FROM booked_months AS s WHERE s.month = first_day) AS booked_spend,
    (SELECT sum(total_spend) FROM monthly_spend WHERE month_date = first_day)::DECIMAL(24, 2)
        AS modeled_spend,
    (SELECT count(*) FROM deal_rows WHERE is_won AND month_of(close_date) = first_day) AS wins
FROM months
