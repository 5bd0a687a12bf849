-- Staged opportunities with timestamps and labels.
SELECT
    opportunity_id, stage_name, lost_reason, source_channel, created_ts,
    demo_set_date::TIMESTAMP AS demo_set_ts, demo_held_ts, close_date::TIMESTAMP AS close_ts,
    account_id
FROM deal_rows
