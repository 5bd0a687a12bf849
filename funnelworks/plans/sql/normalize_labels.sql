-- The three labels of each raw opportunity.
SELECT
    opportunity_id,
    label(stage_name) AS stage_name,
    label(lost_reason_c) AS lost_reason_c,
    label(how_did_you_hear_about_us_c) AS how_did_you_hear_about_us_c
FROM opportunities
