-- A save or a deletion for each deal whose rows differ between the two extracts.
WITH added AS (SELECT * FROM opportunities_later EXCEPT SELECT * FROM opportunities),
kept AS (SELECT * FROM opportunities_later INTERSECT SELECT * FROM opportunities),
removed AS (SELECT * FROM opportunities EXCEPT SELECT * FROM opportunities_later),
differing AS (SELECT opportunity_id FROM added UNION SELECT opportunity_id FROM removed),
saved AS (
    SELECT DISTINCT ON (opportunity_id) *
    FROM (SELECT true AS is_new, * FROM added UNION ALL SELECT false, * FROM kept)
    ORDER BY ALL DESC NULLS LAST
)
SELECT
    ('0x' || md5(opportunity_id || '2024-12-31T23:59:59')[:15])::BIGINT AS change_id,
    TIMESTAMP '2024-12-31 23:59:59' AS changed_at,
    changed_at AS received_at,
    is_new IS NULL AS is_deleted,
    * EXCLUDE (is_new)
FROM differing LEFT JOIN saved USING (opportunity_id)
WHERE opportunity_id IS NOT NULL
