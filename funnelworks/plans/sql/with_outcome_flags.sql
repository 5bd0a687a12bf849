-- The opportunity fact with its two outcome flags.
SELECT
    opportunity_id, account_id, stage_name, source_channel, created_date, demo_set_date,
    demo_held_date, close_date, opp_start_date, loss_reason_group,
    is_won::INT AS closed_won, is_lost::INT AS closed_lost
FROM deal_rows
