"""Jobs that build, serve and maintain the warehouse.

Each job takes a SparkSession and a source and returns a DataFrame. Jobs that write output also
take a `target` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
