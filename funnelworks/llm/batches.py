"""Run Arrow code on size-limited batches inside Spark tasks."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelworks.llm.joins import unique_column_name
from funnelworks.operators.frames import derive
from funnelworks.session import is_local_mode
from funnelworks.sources.files import Folder
from funnelworks.sources.scratch import new_scratch_path

Built = TypeVar("Built")

# One sequence of values per result column.
Columns = Sequence[Sequence | np.ndarray | pa.Array]

BATCH_BYTES = 4 * 1024**2
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_ROOT = Path(__file__).absolute().parents[1]
_contexts_with_package = WeakSet()
_package_lock = Lock()


def with_computed_columns(
    df: DataFrame,
    input_expr: str,
    compute: Callable[[pa.Array], Columns],
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in `output_ddl` by applying `compute` to `input_expr`.

    `input_expr` must evaluate to a non-null string or array. Only that value is sent to Python,
    and `compute` receives about `batch_bytes` at a time.
    """
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        chunks = split_by_bytes(values, batch_bytes)
        return pa.concat_arrays(
            [
                _to_record_batch(compute(chunk), arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    result_column = unique_column_name(df, "_computed")
    result_df = df.withColumn(
        result_column, arrow_udf(compute_batch, spark_schema)(expr(input_expr))
    )
    return derive(
        result_df, **{name: f"{result_column}.{name}" for name in arrow_schema.names}
    ).drop(result_column)


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Apply `compute` to each partition's batches, returning rows with schema `output_ddl`."""
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        return (
            _to_record_batch(result, arrow_schema)
            for result in compute(batches)
            if len(result[0])
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
) -> DataFrame:
    """Apply `compute` to each group, returning rows with schema `output_ddl`.

    Groups must be bounded in size and `keys` must be non-null integers. Unlike `applyInArrow`, this
    sends many groups to Python at once, which matters when most have only two or three rows.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_key, group_slices = None, []
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = 1 + np.flatnonzero(
                (key_values[1:] != key_values[:-1]).any(axis=1)
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                key = key_values[start].tolist()
                if group_slices and key != current_key:
                    yield compute(pa.concat_batches(group_slices))
                    group_slices = []
                current_key = key
                group_slices.append(batch[start:end])
        if group_slices:
            yield compute(pa.concat_batches(group_slices))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, output_ddl
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Wrap `factory` so that each Python worker caches its result until it moves to another job.

    The cache is an initially empty broadcast variable, evicted when a task does not reference it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def split_by_bytes(values: pa.Array, batch_bytes: int) -> list[pa.Array]:
    """Split strings or id lists into consecutive, similarly sized slices of about `batch_bytes`."""
    if pa.types.is_list(values.type):
        sizes = (
            values.type.value_type.byte_width * pc.list_value_length(values).to_numpy()
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    offsets = sizes_to_offsets(sizes + 1)
    num_batches = max(1, round(offsets[-1] / batch_bytes))
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_batches + 1))
    )
    return [values[start:end] for start, end in pairwise(boundaries.tolist())] or [
        values
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into one list per pair of adjacent `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and make this library importable on executors."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(BATCH_BYTES))
    with _package_lock:
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if spark.sparkContext not in _contexts_with_package and _PACKAGE_ROOT.is_dir():
            _ship_package(spark)
            _contexts_with_package.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if is_local_mode(spark):
        python_paths = (str(_PACKAGE_ROOT.parent), sc.environment.get("PYTHONPATH"))
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in _PACKAGE_ROOT.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_ROOT.parent).as_posix(), path.read_bytes()
            )
    shared_dir = Folder(spark, new_scratch_path(spark))
    zip_name = f"{_PACKAGE_ROOT.name}-{uuid4().hex}.zip"
    shared_dir.publish_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(shared_dir.path(zip_name))
