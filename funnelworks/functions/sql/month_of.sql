-- The first day of the month of a date or timestamp.
date_trunc('month', $1)::DATE
