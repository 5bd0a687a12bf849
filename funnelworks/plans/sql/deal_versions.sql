-- Every staged opportunity row and every delivered change, with all that reports derive from it.
WITH versions AS (
    SELECT * FROM stg_opportunities
    UNION ALL BY NAME
    SELECT * REPLACE (
        short_date(demo_set_date) AS demo_set_date, short_date(close_date) AS close_date)
    FROM opportunity_changes
),
typed AS (
    SELECT
        * EXCLUDE (created_date) REPLACE (label(stage_name) AS stage_name),
        label(lost_reason_c) AS lost_reason,
        label(how_did_you_hear_about_us_c) AS source_channel,
        local_time(created_date) AS created_ts,
        local_time(demo_time) AS demo_held_ts
    FROM versions
),
grouped AS (
    SELECT
        *,
        created_ts::DATE AS created_date,
        demo_held_ts::DATE AS demo_held_date,
        channel_of(source_channel) AS channel_group,
        reason_of(lost_reason) AS loss_reason_group
    FROM typed
)
SELECT
    *,
    coalesce(demo_set_date, created_date) AS opp_start_date,
    coalesce(demo_set_date, demo_held_date) IS NOT NULL AS is_set,
    demo_held_date IS NOT NULL AND loss_reason_group <> 'NO_SHOW' AS is_held,
    stage_name IS NOT DISTINCT FROM 'CLOSED WON' AS is_won,
    starts_with(stage_name, 'CLOSED LOST') IS TRUE AS is_lost
FROM grouped
