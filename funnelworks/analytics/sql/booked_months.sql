-- Each month's spend with every line counted once.
SELECT month, sum(coalesce(amount, 0))::DECIMAL(24, 2) AS spend
FROM expense_cells
WHERE month IS NOT NULL
GROUP BY month
