"""Read and write CRM exports in CSV format.

The dialect is RFC 4180 in UTF-8: a header line, quotes doubled inside quoted fields, and no
backslash escapes. An empty field is null and a quoted empty field is the empty string.
"""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from funnelworks.sources.extracts import SchemaMismatchError
from funnelworks.sources.schemas import RAW_SCHEMAS
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import Store

REJECTED_RECORD = "rejected_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file is read by a single task.
_RECORDS_PER_FILE = 1_000_000


def write_export(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder of CSV files that round-trip through `read_export`."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_export(
    spark: SparkSession, folder: str, table: str, line_end: str = "\n"
) -> DataFrame:
    """Read a CSV export using the declared schema of `table`, plus two metadata columns.

    `rejected_record` holds the raw text of a record that does not match the schema, otherwise
    null, and `source_file` is the input file path. The read fails if a file's header differs from
    the declared columns. `line_end` is explicit because auto-detection rewrites line breaks
    inside values.
    """
    schema = StructType(
        [*RAW_SCHEMAS[table], StructField(REJECTED_RECORD, StringType())]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=REJECTED_RECORD,
        # The default null marker (empty string) would also turn quoted empty fields into nulls.
        nullValue=uuid4().hex,
    )
    return reader.csv(folder).selectExpr("*", "_metadata.file_path AS source_file")


def load_export(
    spark: SparkSession,
    folder: str,
    table: str,
    target: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Overwrite the stored raw table with an export's records and return the new contents.

    Malformed records are written to `<table>_rejected` instead. The whole export is parsed before
    either table is written, so an invalid header raises `SchemaMismatchError` and leaves both
    unchanged. Afterwards, `target` can be used as the source of any batch job.
    """
    store = Store(spark, target)
    try:
        parsed_df = materialize(read_export(spark, folder, table, line_end))
    except Py4JJavaError as error:
        cause = error.java_exception.getCause()
        if cause is not None and "CSV header" in cause.toString():
            raise SchemaMismatchError(f"{table}: {cause.getMessage()}") from None
        raise
    rejected_df = parsed_df.filter(f"{REJECTED_RECORD} IS NOT NULL")
    store.replace(
        f"{table}_rejected", rejected_df.select("source_file", REJECTED_RECORD)
    )
    valid_df = parsed_df.filter(f"{REJECTED_RECORD} IS NULL")
    return store.replace(table, valid_df.drop(REJECTED_RECORD, "source_file"))
