-- Each id with several staged rows, and the columns in which they differ.
WITH documents (entity, record_id, document) AS (
    SELECT 'lead', lead_id, to_json(staged) FROM stg_leads AS staged
    UNION ALL
    SELECT 'opportunity', opportunity_id, to_json(staged) FROM stg_opportunities AS staged
),
cells AS (
    SELECT
        entity, record_id, unnest(json_keys(document)) AS column_name,
        unnest(json_extract(document, '$.*')) AS cell
    FROM documents
    WHERE record_id IS NOT NULL
),
compared AS (
    SELECT entity, record_id, column_name, count(*) AS versions
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT [cell::VARCHAR]) > 1
)
SELECT
    entity, record_id, versions,
    string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM compared
GROUP BY ALL
