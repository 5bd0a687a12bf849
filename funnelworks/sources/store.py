"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place leaves it unreadable if the job fails midway, and is not possible
when the job also reads that directory. Spark therefore always writes to a new directory, and the
write is then committed with a small manifest listing the table's directories and files:

    <root>/<table>/data/<write id>[/part=<value>]/*.parquet
    <root>/<table>/versions/0000000001.json

Each version also holds commit metadata (`note`), so jobs can commit progress along with the data.
Nothing is ever deleted; `unused_folders` and `old_versions` list what a retention job may remove.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from posixpath import basename, dirname, join, relpath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelworks.functions.sqltext import identifier
from funnelworks.sources.files import Folder
from funnelworks.sources.layouts import LAYOUTS, PARTITION_COLUMN, TableLayout
from funnelworks.sources.scratch import new_scratch_path

CommitMetadata = Mapping[str, Any]

_ROW_FILE_PATH_EXPR = rf"regexp_extract(_metadata.file_path, r'/(\w+(?:/{PARTITION_COLUMN}=[^/]+)?/[^/]+)\z')"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType
    folders: list[str]
    note: CommitMetadata


class Store:
    """Versioned tables under one root directory. Each table supports one writer at a time.

    The root defaults to a new directory under the shared checkpoint directory. Tables listed in
    `layouts` are partitioned and sorted accordingly on every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        layouts: Mapping[str, TableLayout] = LAYOUTS,
    ):
        self.spark = spark
        self._layouts = layouts
        self.folder = Folder(spark, root or new_scratch_path(spark))
        self.root = self.folder.root

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._last_number(table) > 0

    def note(self, table: str) -> CommitMetadata:
        """Return the latest commit metadata, or an empty mapping if the table does not exist."""
        return self._current(table).note if self.exists(table) else {}

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the result."""
        version = self._current(table)
        return self._scan(table, version.schema, version.folders)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._commit(table, _Version(1, schema, [], {}))

    def annotate(self, table: str, note: CommitMetadata) -> None:
        """Record progress in a metadata-only commit."""
        current = self._current(table)
        self._commit(
            table, _Version(current.number + 1, current.schema, current.folders, note)
        )

    def replace(
        self, table: str, rows: DataFrame, *, note: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them, read back from storage."""
        version_number = self._last_number(table) + 1
        folders = self._write(table, rows)
        self._commit(table, _Version(version_number, rows.schema, folders, note or {}))
        return self._scan(table, rows.schema, folders)

    def link(
        self, table: str, source_store: "Store", *, note: CommitMetadata | None = None
    ) -> DataFrame:
        """Shallow clone the table from `source_store`, referencing its files without copying them.

        Both stores must be on the same file system, and `source_store` must retain the files.
        Later writes to this store do not modify them.
        """
        version_number = self._last_number(table) + 1
        source_version = source_store._current(table)
        data_dir = self._path(table, "")
        folders = [
            relpath(source_store._path(table, folder), data_dir)
            for folder in source_version.folders
        ]
        self._commit(
            table, _Version(version_number, source_version.schema, folders, note or {})
        )
        return self._scan(table, source_version.schema, folders)

    def append(
        self, table: str, rows: DataFrame, *, note: CommitMetadata | None = None
    ) -> DataFrame:
        """Append `rows` and read back only those rows. New columns are null in existing rows."""
        current = self._current(table)
        schema = _merge_schemas(table, current.schema, rows.schema)
        new_folders = self._write(table, rows)
        self._commit(
            table,
            _Version(
                current.number + 1, schema, current.folders + new_folders, note or {}
            ),
        )
        return self._scan(table, schema, new_folders)

    def replace_rows(
        self,
        table: str,
        flag_outdated: Callable[[DataFrame], DataFrame],
        rows: DataFrame,
        *,
        note: CommitMetadata | None = None,
    ) -> None:
        """Delete outdated rows and insert `rows`, rewriting only affected files (copy-on-write).

        `flag_outdated` adds a boolean `outdated` column to stored rows, true for those to delete.
        """
        current = self._current(table)
        schema = _merge_schemas(table, current.schema, rows.schema)
        affected_files = self._files_with_outdated_rows(table, current, flag_outdated)
        flagged_df = flag_outdated(self._scan(table, schema, sorted(affected_files)))
        retained_df = flagged_df.filter("outdated IS NOT TRUE").selectExpr(
            *map(identifier, schema.names)
        )
        new_folders = self._write(
            table, retained_df.unionByName(rows, allowMissingColumns=True)
        )
        unchanged_entries = self._without_files(table, current.folders, affected_files)
        self._commit(
            table,
            _Version(
                current.number + 1, schema, unchanged_entries + new_folders, note or {}
            ),
        )

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends, preserving the commit metadata."""
        self.replace(table, self.read(table).hint("rebalance"), note=self.note(table))

    def only_folder(self, table: str) -> str:
        """Return the root-relative data directory of a table produced by a single write."""
        (write_folder,) = set(map(_get_write_folder, self._current(table).folders))
        return f"{table}/data/{write_folder}"

    def unused_folders(self, table: str) -> list[str]:
        """List superseded and uncommitted data paths, to remove once no job is using the table."""
        referenced = set(self._current(table).folders)
        referenced |= set(map(dirname, referenced))
        unused_paths = []
        for write_id in self.folder.names(f"{table}/data/*"):
            folders = self._parts(table, write_id) or [write_id]
            unused_paths += [
                self._path(table, folder)
                for folder in folders
                if folder not in referenced
            ]
        return unused_paths

    def old_versions(self, table: str) -> list[str]:
        """List superseded manifest paths. Removing them keeps long-running streams' commits fast."""
        names = self.folder.names(f"{table}/versions/*.json")[:-1]
        return [self.folder.path(f"{table}/versions/{name}") for name in names]

    def _files_with_outdated_rows(
        self,
        table: str,
        version: _Version,
        flag_outdated: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        if not version.folders:
            return set()
        stored_df = self._scan(table, version.schema, version.folders)
        outdated_df = flag_outdated(
            stored_df.selectExpr("*", f"{_ROW_FILE_PATH_EXPR} AS _file")
        ).filter("outdated")
        files = (
            unquote(file)
            for (file,) in outdated_df.select("_file").distinct().collect()
        )
        parent_by_write_id = {
            basename(folder): dirname(folder)
            for folder in map(_get_write_folder, version.folders)
        }
        return {
            join(parent_by_write_id[_get_write_folder(file)], file) for file in files
        }

    def _without_files(
        self, table: str, folders: list[str], files: set[str]
    ) -> list[str]:
        """Exclude `files` from manifest entries, expanding affected folders to their other files."""
        affected_folders = sorted(set(folders).intersection(map(dirname, files)))
        expanded_files = [
            f"{folder}/{name}"
            for folder in affected_folders
            for name in self.folder.names(f"{table}/data/{folder}/*.parquet")
        ]
        excluded = files.union(affected_folders)
        return [entry for entry in folders + expanded_files if entry not in excluded]

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        write_id = uuid4().hex
        layout = self._layouts.get(table)
        if layout is None:
            rows.write.parquet(self._path(table, write_id))
            return [write_id]
        # Rebalancing coalesces a small partition into one file and splits a large one across many.
        partitioned_df = rows.selectExpr(
            "*", f"{layout.split_by} AS {PARTITION_COLUMN}"
        ).hint("rebalance", PARTITION_COLUMN)
        writer = partitioned_df.sortWithinPartitions(
            PARTITION_COLUMN, *layout.sort_by
        ).write.partitionBy(PARTITION_COLUMN)
        writer.parquet(self._path(table, write_id))
        return self._parts(table, write_id) or [write_id]

    def _scan(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        if folders:
            paths = [self._path(table, folder) for folder in folders]
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
                for field in schema
            )
        )

    def _parts(self, table: str, write_id: str) -> list[str]:
        names = self.folder.names(f"{table}/data/{write_id}/{PARTITION_COLUMN}=*")
        return [f"{write_id}/{name}" for name in names]

    def _path(self, table: str, folder: str) -> str:
        return self.folder.path(f"{table}/data/{folder}")

    def _last_number(self, table: str) -> int:
        name = self.folder.last_name(f"{table}/versions/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _current(self, table: str) -> _Version:
        version_number = self._last_number(table)
        if not version_number:
            raise FileNotFoundError(f"no finished table {table} under {self.root}")
        manifest = json.loads(
            self.folder.read_text(_get_version_path(table, version_number))
        )
        schema = StructType.fromJson(manifest["schema"])
        return _Version(version_number, schema, manifest["folders"], manifest["note"])

    def _commit(self, table: str, version: _Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "folders": version.folders,
            "note": dict(version.note),
        }
        self.folder.publish_text(
            _get_version_path(table, version.number), json.dumps(manifest)
        )


def _get_version_path(table: str, version_number: int) -> str:
    return f"{table}/versions/{version_number:010d}.json"


def _get_write_folder(entry: str) -> str:
    """Truncate a manifest entry after its write ID, keeping the path prefix of a shallow clone."""
    prefix, separator, suffix = entry.rpartition("/data/")
    return prefix + separator + suffix.partition("/")[0]


def _merge_schemas(
    table: str, stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append new columns to the stored schema. Raise TypeError if a column's type changes."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    for field in incoming_schema:
        if (
            field.name in stored_types
            and stored_types[field.name] != field.dataType.simpleString()
        ):
            raise TypeError(
                f"{table}.{field.name} is stored as {stored_types[field.name]}"
            )
    return StructType(
        [
            *stored_schema,
            *(field for field in incoming_schema if field.name not in stored_types),
        ]
    )
