"""Read raw tables and validate them against their declared schemas.

A source is either a folder or a catalog namespace, such as `catalog:crm.raw`.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from funnelworks.sources.schemas import RAW_SCHEMAS
from funnelworks.sources.store import Store

CATALOG_PREFIX = "catalog:"

BATCH_BYTES_SETTING = "spark.funnelworks.streamBatchBytes"
_DEFAULT_BATCH_BYTES = 4 * 1024**3

# Stored types that the Parquet reader converts losslessly to the declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


class FeedIncrement(NamedTuple):
    """A feed's new `rows`, with fingerprints (`stamps`) of its full current contents."""

    rows: DataFrame
    stamps: list[str]


def file_name(table: str) -> str:
    """Return the name of a table's Parquet file or directory within a source folder."""
    return f"{table}.parquet"


class FolderSource:
    """Reads raw tables from a folder, stored as `<table>.parquet` or loaded from a CSV export."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = Store(spark, folder)
        self._folder = self._store.folder

    def read(self, table: str) -> DataFrame:
        """Read the table's declared columns in schema order, without transforming values."""
        path = self._folder.path(self._locate(table))
        check_schema(table, self._spark.read.parquet(path).schema)
        return self._spark.read.schema(RAW_SCHEMAS[table]).parquet(path)

    def stream(self, table: str) -> DataFrame:
        """Stream the table's Parquet files, validating the schema first if any files exist."""
        if self.has_arrived(table):
            self.read(table)
        # The file source requires a directory or glob. A brace glob also matches a single file.
        path_glob = self._folder.path(f"{{{file_name(table)}}}")
        return (
            _create_stream_reader(self._spark)
            .schema(RAW_SCHEMAS[table])
            .parquet(path_glob)
        )

    def has_arrived(self, table: str) -> bool:
        """Return whether the table has data files yet. A stream may start on an empty folder."""
        return self._folder.has_data(file_name(table))

    def stamp(self, table: str) -> str:
        """Return a fingerprint that changes when the table is overwritten or files are added."""
        return self._folder.stamp(self._locate(table))

    def unseen(self, table: str, seen_fingerprints: Collection[str]) -> FeedIncrement:
        """Read the table incrementally, skipping files listed in `seen_fingerprints`."""
        df = self.read(table)
        paths_by_fingerprint = self._folder.file_stamps(df.inputFiles())
        new_paths = [
            paths_by_fingerprint[fingerprint]
            for fingerprint in paths_by_fingerprint.keys() - seen_fingerprints
        ]
        reader = self._spark.read.schema(df.schema)
        return FeedIncrement(
            reader.parquet(*new_paths) if new_paths else df.limit(0),
            sorted(paths_by_fingerprint),
        )

    def _locate(self, table: str) -> str:
        return (
            self._store.only_folder(table)
            if self._store.exists(table)
            else file_name(table)
        )


class CatalogSource:
    """Reads raw tables from a catalog namespace, with the same interface as `FolderSource`."""

    def __init__(self, spark: SparkSession, namespace: str):
        self._spark = spark
        self._namespace = namespace

    def read(self, table: str) -> DataFrame:
        return _cast_to_declared_schema(
            table, self._spark.table(f"{self._namespace}.{table}")
        )

    def stream(self, table: str) -> DataFrame:
        return _cast_to_declared_schema(
            table,
            _create_stream_reader(self._spark).table(f"{self._namespace}.{table}"),
        )

    def has_arrived(self, table: str) -> bool:
        return True

    def stamp(self, table: str) -> str:
        """Return a fingerprint of the rows, since not all catalog tables are file-based."""
        checksum_expr = "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(20)))"
        return "{}:{}".format(
            *self.read(table).selectExpr("count(*)", checksum_expr).first()
        )

    def unseen(self, table: str, seen_fingerprints: Collection[str]) -> FeedIncrement:
        """Return all rows if the table has changed, otherwise an empty increment."""
        df = self.read(table)
        fingerprint = self.stamp(table)
        return FeedIncrement(
            df.limit(0) if fingerprint in seen_fingerprints else df, [fingerprint]
        )


def open_source(spark: SparkSession, source: str) -> FolderSource | CatalogSource:
    """Return the catalog or folder reader for a source location."""
    if source.startswith(CATALOG_PREFIX):
        return CatalogSource(spark, source.removeprefix(CATALOG_PREFIX))
    return FolderSource(spark, source)


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table from a source and validate it against its declared schema."""
    return open_source(spark, source).read(table)


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatchError` listing any declared columns that are missing or mistyped.

    Spark would otherwise read a missing column as all nulls, and reports would silently show zeros.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in RAW_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type not in {
            expected_type,
            "void",
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def _cast_to_declared_schema(table: str, df: DataFrame) -> DataFrame:
    check_schema(table, df.schema)
    return df.to(RAW_SCHEMAS[table])


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that caps micro-batch size, which also bounds a hot key's data per task."""
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)
        ),
        # By default, Spark skips files a week older than the newest, which can drop late arrivals.
        maxFileAge="36500d",
    )
