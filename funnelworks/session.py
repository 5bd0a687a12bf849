"""Spark session setup. The tuning settings affect performance only, not job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults, applied only when the deployment does not set them.
_TUNING_SETTINGS = {
    # Convert a sort-merge join to a shuffled hash join if every partition of one side fits in 64MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # No job ships custom classes, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_or_create_session(
    name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with `settings` overriding the deployment's configuration."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in _TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
