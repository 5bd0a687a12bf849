"""Tests that table writes are atomic and partial updates rewrite only the affected files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from funnelworks import Store
from funnelworks.sources.layouts import TableLayout
from funnelworks.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a folder"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_overwrites_all_rows(spark, store):
    previous_df = store.replace("numbers", spark.range(5))
    store.replace("numbers", store.read("numbers").filter("id > 2"), note={"step": 2})
    assert ids(store.read("numbers")) == [3, 4]
    assert store.note("numbers") == {"step": 2}
    assert ids(previous_df) == [0, 1, 2, 3, 4]


def test_failed_write_leaves_table_unchanged(spark, store):
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        store.replace("numbers", failing_df)
    assert not store.exists("numbers")
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")

    store.replace("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        store.append("numbers", failing_df)
    assert ids(store.read("numbers")) == [0, 1]


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    store.create("numbers", spark.range(0).schema)
    assert store.read("numbers").collect() == []
    store.append("numbers", spark.range(1))
    appended_df = store.append(
        "numbers", spark.range(1, 2).selectExpr("'new' AS origin", "id")
    )
    assert appended_df.collect() == [(1, "new")]
    assert dict(store.read("numbers").collect()) == {0: None, 1: "new"}
    with pytest.raises(TypeError, match="numbers.id is stored as bigint"):
        store.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_replace_rows_rewrites_only_affected_partitions(spark, store):
    store = Store(spark, store.root, {"numbers": TableLayout("nullif(id DIV 10, 0)")})
    original_files = set(store.replace("numbers", spark.range(30)).inputFiles())
    store.replace_rows(
        "numbers",
        lambda df: df.selectExpr("*", "id BETWEEN 5 AND 19 AS outdated"),
        spark.range(40, 42),
    )
    updated_df = store.read("numbers")
    assert ids(updated_df) == [*range(5), *range(20, 30), 40, 41]
    assert [
        Path(file).parent.name for file in original_files & set(updated_df.inputFiles())
    ] == ["part=2"]
    assert len(store.unused_folders("numbers")) == 2


def test_replace_rows_preserves_unaffected_files_within_folder(spark, store):
    original_files = set(
        store.replace("numbers", spark.range(0, 40, numPartitions=4)).inputFiles()
    )
    for deleted_id in (3, 25):
        store.replace_rows(
            "numbers",
            lambda df: df.selectExpr("*", f"id = {deleted_id} AS outdated"),
            spark.range(0),
        )
    assert ids(store.read("numbers")) == sorted(set(range(40)) - {3, 25})
    assert len(original_files & set(store.read("numbers").inputFiles())) == 2
    assert store.unused_folders("numbers") == []


@pytest.mark.parametrize(
    "layouts", [{}, {"numbers": TableLayout("id DIV 10")}], ids=["whole", "split"]
)
def test_linked_table_shares_files_but_isolates_writes(spark, tmp_path, layouts):
    source_store, store = (
        Store(spark, f"file://{tmp_path}/{name}", layouts) for name in ("data", "a b")
    )
    source_files = set(
        source_store.replace(
            "numbers", spark.range(0, 30, numPartitions=3)
        ).inputFiles()
    )
    assert set(store.link("numbers", source_store).inputFiles()) == source_files
    assert (
        spark.read.parquet(store.folder.path(store.only_folder("numbers"))).count()
        == 30
    )

    store.replace_rows(
        "numbers",
        lambda df: df.selectExpr("*", "id < 5 AS outdated"),
        spark.range(30, 32),
    )
    assert ids(store.read("numbers")) == list(range(5, 32))
    assert ids(source_store.read("numbers")) == list(range(30))
    assert (
        store.unused_folders("numbers") == source_store.unused_folders("numbers") == []
    )


def test_table_is_usable_after_deleting_old_versions(spark, store):
    for row_count in (1, 2, 3):
        store.replace("numbers", spark.range(row_count))
    for path in store.old_versions("numbers"):
        Path(path).unlink()
    store.append("numbers", spark.range(1))
    assert ids(store.read("numbers")) == [0, 0, 1, 2]


def test_compact_preserves_rows_and_commit_metadata(spark, store):
    store.replace("numbers", spark.range(3))
    store.append("numbers", spark.range(2), note={"batch": 4})
    store.compact("numbers")
    assert ids(store.read("numbers")) == [0, 0, 1, 1, 2]
    assert len(store.read("numbers").inputFiles()) == 1
    assert store.note("numbers") == {"batch": 4}


def test_detects_concurrent_write_conflict(spark, store):
    store.replace("numbers", spark.range(3))

    def mark_outdated_with_concurrent_write(df):
        store.replace("numbers", spark.range(7, 8))
        return df.selectExpr("*", "true AS outdated")

    with pytest.raises(FileExistsError):
        store.replace_rows(
            "numbers", mark_outdated_with_concurrent_write, spark.range(1)
        )
    assert ids(store.read("numbers")) == [7]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert Store(spark).root.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session)
