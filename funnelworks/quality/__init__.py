"""Data quality checks and audits. They count and list violations without removing any rows."""
