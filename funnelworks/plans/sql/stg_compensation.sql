-- The sales pay sheet, parsed line by line.
SELECT
    month_label(month) AS month,
    money(outbound_sales_team) AS outbound_sales_team,
    money(inbound_sales_team) AS inbound_sales_team
FROM expenses_salary_and_commissions
