"""Exactly-once streaming sinks for stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from funnelworks.operators.frames import union_by_name, summarize, build_sum_measures
from funnelworks.session import is_local_mode
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import CommitMetadata, Store

# Rows may arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A stream, its output mode, and the function that writes each micro-batch to a stored table.

    The checkpoint is stored in the table's directory, so a new run resumes where the last one
    stopped. Each commit records its batch ID, so replayed batches are not written twice.
    """

    table: str
    rows: DataFrame
    output_mode: str
    write: Callable[[Store, str, DataFrame, CommitMetadata], object]
    # The table's schema, if it differs from the stream's.
    schema: StructType | None = None

    def start(self, target: str, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at interval `every` (e.g. "5 minutes") or with availableNow."""
        spark = self.rows.sparkSession
        store = Store(spark, target)
        store.create(self.table, self.schema or self.rows.schema)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            batch_store = Store(batch.sparkSession, target)
            if batch_id > batch_store.note(self.table).get("batch", -1):
                self.write(batch_store, self.table, batch, {"batch": batch_id})
            else:
                # Already committed, but Spark saves the batch's state only if its rows are consumed.
                batch.write.format("noop").mode("append").save()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", store.folder.path(f"{self.table}/checkpoint"))
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        with _state_store_defaults(spark):
            return writer.start()

    def run(self, target: str | None = None, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the table."""
        store = Store(self.rows.sparkSession, target)
        query = self.start(store.root, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return store.read(self.table)


def create_append_table(table: str, stream_df: DataFrame) -> LiveTable:
    """Create a live table that appends each micro-batch."""
    return LiveTable(table, stream_df, "append", _append_batch)


def create_totals_table(
    table: str,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    *keys: str,
) -> LiveTable:
    """Create a small live table of running totals by `keys`, summing each batch's `aggregate`."""
    empty_df = stream_df.sparkSession.range(0).select(
        *(
            lit(None).cast(field.dataType).alias(field.name)
            for field in stream_df.schema
        )
    )
    schema = aggregate(empty_df).schema
    sum_measures = build_sum_measures(
        *(name for name in schema.names if name not in keys)
    )

    def update_totals(
        store: Store, table: str, batch: DataFrame, note: CommitMetadata
    ) -> None:
        combined_df = union_by_name(store.read(table), aggregate(materialize(batch)))
        store.replace(table, summarize(combined_df, *keys, **sum_measures), note=note)

    return LiveTable(table, stream_df, "append", update_totals, schema)


def _append_batch(
    store: Store, table: str, batch: DataFrame, note: CommitMetadata
) -> None:
    store.append(table, batch, note=note)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily fill in unset state store settings so that a starting query inherits them."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and the default 200 overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
