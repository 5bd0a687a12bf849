-- The opportunity fact with its two demo flags.
SELECT
    opportunity_id, account_id, stage_name, source_channel, created_date, demo_set_date,
    demo_held_date, close_date, opp_start_date, loss_reason_group,
    is_set::INT AS demos_set, is_held::INT AS demos_held
FROM deal_rows
