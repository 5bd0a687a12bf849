-- Typed opportunities with their five days.
SELECT
    opportunity_id, stage_name, lost_reason, source_channel, created_ts,
    demo_set_date::TIMESTAMP AS demo_set_ts, demo_held_ts, close_date::TIMESTAMP AS close_ts,
    account_id, created_date, demo_set_date, demo_held_date, close_date, opp_start_date
FROM deal_rows
