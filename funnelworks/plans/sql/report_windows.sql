-- The reporting window and the half year before it.
SELECT *
FROM (VALUES
    (DATE '2024-01-01', DATE '2024-06-30', true),
    (DATE '2023-07-01', DATE '2023-12-31', false)
) AS windows (start_date, end_date, is_default)
