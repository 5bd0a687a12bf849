"""Column-level transformations, each defined once as a Spark SQL expression.

These functions take a SQL string, usually a column name, and return a SQL string. The same logic
can be reused in DataFrames, streams, views and SQL functions, and always runs inside the JVM.
"""
