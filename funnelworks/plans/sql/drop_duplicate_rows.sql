-- Raw opportunities without exact copies.
SELECT DISTINCT * FROM opportunities
