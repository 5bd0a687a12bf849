-- Each win that follows a loss at the same account.
WITH wins AS (SELECT *, row_number() OVER () AS win_no FROM deal_rows WHERE is_won)
SELECT
    wins.account_id,
    wins.opportunity_id,
    wins.close_date,
    count(*) AS earlier_losses,
    max(lost.close_date) AS last_loss_date,
    first(lost.loss_reason_group ORDER BY lost.close_date DESC, lost.loss_reason_group)
        AS last_loss_reason_group,
    (wins.close_date - max(lost.close_date))::INT AS days_between
FROM wins
JOIN deal_rows AS lost
    ON lost.is_lost AND lost.account_id = wins.account_id AND lost.close_date < wins.close_date
GROUP BY win_no, wins.account_id, wins.opportunity_id, wins.close_date
