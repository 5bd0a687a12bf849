-- Each loss reason text with its group.
SELECT DISTINCT lost_reason AS reason_key, loss_reason_group AS reason_group
FROM deal_rows
WHERE lost_reason IS NOT NULL
