-- The versions that stem from the extract.
SELECT * FROM deal_versions WHERE change_id IS NULL
