"""Test merges, incremental loads and backfills with reruns, late-arriving data and failures."""

from datetime import date, datetime
from pathlib import Path

import pytest

from funnelworks import Model, Period, Store
from funnelworks.plans import maintenance, tables, views
from funnelworks.plans.refresh import build_tables
from funnelworks.statements import build_statement
from tests.awkward import generate_edge_case_tables
from tests.builders import make_change, deal, append_raw_rows, write_source
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.small_firm import SMALL_FIRM


@pytest.fixture
def split_feed(tmp_path):
    """Return two sources, each with the edge-case extract and half its changes in random order."""
    raw_tables = generate_edge_case_tables()
    changes = raw_tables["opportunity_changes"]
    return [
        write_source(
            tmp_path / f"half{n}",
            opportunities=raw_tables["opportunities"],
            opportunity_changes=changes[n::2],
        )
        for n in range(2)
    ]


def fail_before_commit(monkeypatch, table):
    """Inject a failure after the data for `table` is written but before it is committed."""
    original_commit = Store._commit

    def failing_commit(store, name, version):
        if name == table:
            raise InterruptedError
        original_commit(store, name, version)

    monkeypatch.setattr(Store, "_commit", failing_commit)


def test_batched_and_replayed_merges_match_single_merge(
    spark, awkward, split_feed, target
):
    for source in [*split_feed, split_feed[0]]:
        merged_df = maintenance.merge_opportunity_changes(spark, source, target)
    assert_matches_sql(merged_df, awkward, build_statement("merge_opportunity_changes"))


def test_merge_is_atomic_and_touches_only_affected_files(
    spark, tmp_path, target, monkeypatch
):
    changes = [make_change(1, "2024-10-01", deal("O8"))]
    source = write_source(tmp_path, **SMALL_FIRM)
    before_df = maintenance.merge_opportunity_changes(spark, source, target)
    append_raw_rows(source, "opportunity_changes", changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "fact_opportunity")
        maintenance.merge_opportunity_changes(spark, source, target)
    assert_same_rows(
        Store(spark, target).read("fact_opportunity").collect(), before_df.collect()
    )

    after_df = maintenance.merge_opportunity_changes(spark, source, target)
    assert_same_rows(
        after_df.collect(), before_df.filter("opportunity_id <> 'O8'").collect()
    )
    assert len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1
    assert set(after_df.inputFiles()) < set(before_df.inputFiles())


def test_merge_rewrites_one_file_for_new_change_and_none_for_duplicate(
    new_session, tmp_path, target
):
    def merge_and_list_files():
        merged_df = maintenance.merge_opportunity_changes(spark, source, target)
        return set(merged_df.inputFiles()), set(Path(target).rglob("*.parquet"))

    spark = new_session({"spark.sql.files.maxRecordsPerFile": "10"})
    deals = [deal(f"O{n}", "Qualified", "2024-09-01") for n in range(100)]
    source = write_source(tmp_path / "source", opportunities=deals)
    changes = [make_change(1, "2024-10-01", deal("O7", "Demo Set", "2024-09-01"))]
    files_before, _ = merge_and_list_files()
    append_raw_rows(source, "opportunity_changes", changes)
    files_after, files_on_disk = merge_and_list_files()
    assert (len(files_before), len(files_before - files_after)) == (10, 1)

    assert merge_and_list_files() == (files_after, files_on_disk)
    append_raw_rows(source, "opportunity_changes", changes)
    assert merge_and_list_files() == (files_after, files_on_disk)
    assert Store(spark, target).read(maintenance.APPLIED_CHANGES).count() == 1


def test_incremental_load_picks_up_appended_changes(spark, tmp_path, target):
    def refresh_funnel():
        return maintenance.incremental_funnel_daily(
            spark, source, target, batch_starts=[]
        )

    won_deal = deal("O1", "Closed Won", "2024-09-01", "Google")
    source = write_source(
        tmp_path,
        opportunities=[won_deal],
        opportunity_changes=[make_change(2, "2024-10-02", deal("O1"))],
    )
    assert refresh_funnel().collect() == []
    stale_upsert = make_change(1, "2024-10-01", won_deal)
    newer_upsert = make_change(3, "2024-10-02", won_deal)
    append_raw_rows(source, "opportunity_changes", [stale_upsert])
    assert refresh_funnel().collect() == []
    append_raw_rows(source, "opportunity_changes", [newer_upsert])
    restored_df = refresh_funnel()
    assert restored_df.collect() == [(date(2024, 9, 1), "SEARCH", 1, 0, 0, 1, 0)]
    assert refresh_funnel().inputFiles() == restored_df.inputFiles()


def test_incremental_load_after_backfill_reads_only_new_file_without_double_counting(
    spark, tmp_path, target
):
    deals = [deal(f"O{month}", "Qualified", f"2024-0{month}-01") for month in (1, 8, 9)]
    wins = [
        make_change(n, "2024-10-01", {**row, "stage_name": "Closed Won"})
        for n, row in enumerate(deals)
    ]
    source = write_source(
        tmp_path / "source", opportunities=deals, opportunity_changes=wins[2:]
    )
    maintenance.incremental_funnel_daily(spark, source, target)
    append_raw_rows(source, "opportunity_changes", wins[:2])
    maintenance.backfill_funnel_months(spark, source, target)

    model = Model(spark, source).reading(opportunities="gone")
    checkpoint = Store(spark, target).note(maintenance.FUNNEL_LEDGER)["feed"]
    assert (
        len(model.extracts.unseen("opportunity_changes", checkpoint).rows.inputFiles())
        == 1
    )
    assert_same_rows(
        maintenance.incremental_funnel_daily(spark, model, target).collect(),
        [(date(2024, month, 1), None, 1, 0, 0, 1, 0) for month in (1, 8, 9)],
    )


def test_extend_dimensions_deduplicates_and_is_idempotent(spark, tmp_path, target):
    changes = [
        make_change(
            1, "2024-10-01", deal("O9", "Qualified", source=" youtube "), "2024-10-09"
        ),
        make_change(2, "2024-10-02", deal("O9", "Qualified", source="YouTube")),
        make_change(3, "2024-10-03", deal("O9", "Qualified", source="Google")),
        make_change(4, "2024-10-04", deal("O9", source="only on a deletion")),
    ]
    source = write_source(tmp_path, **SMALL_FIRM, opportunity_changes=changes)
    first_run_df = maintenance.extend_dimensions(spark, source, target)
    added_rows = first_run_df.filter("added_at IS NOT NULL").collect()
    assert added_rows == [("channel", "YOUTUBE", "VIDEO", datetime(2024, 10, 2))]
    assert_same_rows(
        maintenance.extend_dimensions(spark, source, target).collect(),
        first_run_df.collect(),
    )


def test_backfill_overwrites_only_requested_month_partitions(spark, tmp_path, target):
    changes = [
        make_change(1, "2024-10-01", deal("O7")),
        make_change(2, "2024-10-01", deal("O1")),
    ]
    source = write_source(tmp_path, **SMALL_FIRM, opportunity_changes=changes)
    period = Period(date(2024, 2, 20), date(2024, 3, 1))
    first_run_df = maintenance.backfill_funnel_months(spark, source, target, period)
    rerun_df = maintenance.backfill_funnel_months(spark, source, target, period)

    backfill_flags = sorted(
        (row.dt.month, row.backfilled) for row in rerun_df.collect()
    )
    assert backfill_flags == [
        *[(1, False)] * 3,
        (2, True),
        (2, True),
        (6, False),
        (12, False),
    ]
    assert_same_rows(rerun_df.collect(), first_run_df.collect())
    unchanged_partitions = {
        Path(file).parent.name
        for file in set(first_run_df.inputFiles()) & set(rerun_df.inputFiles())
    }
    assert unchanged_partitions == {
        "part=2023-12-01",
        "part=2024-01-01",
        "part=2024-06-01",
    }


@pytest.mark.parametrize(
    "writer", [tables.funnel_daily, maintenance.incremental_funnel_daily]
)
def test_backfill_preserves_other_partitions_after_any_writer(
    spark, small_firm, target, writer
):
    files_before = set(writer(spark, small_firm, target).inputFiles())
    march = Period(date(2024, 3, 1), date(2024, 3, 31))
    files_after = set(
        maintenance.backfill_funnel_months(
            spark, small_firm, target, march
        ).inputFiles()
    )
    assert [Path(file).parent.name for file in files_before - files_after] == [
        "part=2024-03-01"
    ]


def test_all_writers_partition_fact_opportunity_by_start_month(
    spark, small_firm, target
):
    store = Store(spark, target)
    expected_partitions = {
        f"part={month}-01"
        for month in ("2023-12", "2024-01", "2024-02", "2024-03", "2024-06")
    }
    for write in (
        lambda: maintenance.merge_opportunity_changes(spark, small_firm, target),
        lambda: tables.fact_opportunity(spark, small_firm, target),
        lambda: views.publish_report_views(spark, small_firm, target),
        lambda: store.compact("fact_opportunity"),
    ):
        write()
        assert {
            Path(file).parent.name
            for file in store.read("fact_opportunity").inputFiles()
        } == expected_partitions


def test_merging_extract_diff_reproduces_later_extract(spark, tmp_path):
    unchanged = deal("same", "Qualified")
    stale = deal("deduplicated", "Qualified")
    current = deal("deduplicated", "Demo Set")
    old_rows = [
        unchanged,
        unchanged,
        stale,
        current,
        deal("gone", "On Hold"),
        deal("moved", "Demo Set"),
    ]
    new_rows = [
        unchanged,
        current,
        deal("moved", "Closed Won"),
        deal("new", "Qualified"),
        deal("blank"),
    ]
    old_source = write_source(
        tmp_path / "before", opportunities=[*old_rows, deal(None)]
    )
    new_source = write_source(tmp_path / "after", opportunities=[*new_rows, deal(None)])

    changes_df = maintenance.changes_between_extracts(
        spark, new_source, old_source, datetime(2024, 10, 31)
    )
    assert dict(changes_df.select("opportunity_id", "is_deleted").collect()) == {
        "gone": True,
        **dict.fromkeys(["deduplicated", "moved", "new", "blank"], False),
    }

    append_raw_rows(
        old_source,
        "opportunity_changes",
        [row.asDict() for row in changes_df.collect()],
    )
    merged_df = maintenance.merge_opportunity_changes(spark, old_source).drop(
        "change_id"
    )
    assert_same_rows(
        merged_df.collect(), Model(spark, new_source)["fact_opportunity"].collect()
    )
