-- The newest state of each changed deal that is not deleted.
SELECT
    opportunity_id, account_id, stage_name, source_channel, created_date, demo_set_date,
    demo_held_date, close_date, opp_start_date, loss_reason_group, change_id, changed_at
FROM newest_saves
