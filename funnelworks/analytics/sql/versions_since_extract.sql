-- The changes, after a save of unknown time for each deal that is open in the extract.
SELECT opportunity_id, changed_at, change_id, is_deleted, stage_name FROM deal_versions
UNION ALL
SELECT opportunity_id, TIMESTAMP '0001-01-01', 0, false, max(stage_name)
FROM deal_versions
WHERE change_id IS NULL AND opportunity_id IS NOT NULL
GROUP BY opportunity_id
HAVING NOT bool_or(is_won OR is_lost)
