-- Twelve months of the fee and the share of sales.
12 * (500 + 0.05::DOUBLE * coalesce($1, 0))
