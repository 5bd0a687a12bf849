-- Each relation's kind and rows, and each view's main total in the reporting window.
SELECT relation, kind, relations.row_count, total
FROM refresh_warehouse AS relations
    LEFT JOIN publish_report_views ON view_name = relation AND window_start = '2024-01-01'
