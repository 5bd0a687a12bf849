-- The newest change of each deal, unless it is a deletion.
SELECT *
FROM deal_versions
WHERE change_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
