-- The twenty most used terms in the notes of each reason group.
WITH terms AS (
    SELECT
        loss_reason_group,
        unnest(list_distinct(regexp_split_to_array(lower(closed_lost_notes_c), '\PL+'))) AS term
    FROM deal_rows
    WHERE is_lost
)
SELECT
    loss_reason_group,
    term,
    row_number() OVER (PARTITION BY loss_reason_group ORDER BY count(*) DESC, term)::INT
        AS term_rank,
    count(*) AS notes,
    count(*) / sum(count(*)) OVER (PARTITION BY term) AS group_share
FROM terms
WHERE length(term) >= 4
GROUP BY loss_reason_group, term
QUALIFY term_rank <= 20
