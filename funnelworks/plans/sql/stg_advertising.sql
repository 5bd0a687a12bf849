-- The advertising sheet, parsed line by line.
SELECT month_label(month) AS month, money(advertising) AS advertising
FROM expenses_advertising
