-- How complete each column of the four extracts is.
WITH documents (table_name, document) AS (
    SELECT 'leads', to_json(raw) FROM leads AS raw
    UNION ALL
    SELECT 'opportunities', to_json(raw) FROM opportunities AS raw
    UNION ALL
    SELECT 'expenses_advertising', to_json(raw) FROM expenses_advertising AS raw
    UNION ALL
    SELECT 'expenses_salary_and_commissions', to_json(raw)
    FROM expenses_salary_and_commissions AS raw
),
cells AS (
    SELECT
        table_name, unnest(json_keys(document)) AS column_name, unnest(document ->> '$.*') AS cell
    FROM documents
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    max(length(cell)) FILTER (data_type = 'VARCHAR')::INT AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'leads', 'opportunities', 'expenses_advertising', 'expenses_salary_and_commissions')
GROUP BY ALL
