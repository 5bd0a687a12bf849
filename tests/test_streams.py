"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from funnelworks import Model, Store
from funnelworks.operators.skew import ROWS_PER_TASK_SETTING
from funnelworks.sources.extracts import BATCH_BYTES_SETTING
from funnelworks.statements import build_statement
from funnelworks.streaming import feeds
from funnelworks.streaming.arrivals import StagedStreams
from funnelworks.streaming.sinks import create_append_table
from tests.awkward import generate_edge_case_tables
from tests.builders import append_raw_rows, lead, won, write_source
from tests.comparison import assert_matches_sql

STREAMS = {
    "stg_leads": feeds.stream_stg_leads,
    "funnel_daily": feeds.stream_funnel_daily,
    "linked_deal_values": feeds.stream_won_deal_value,
    "current_opportunities": feeds.stream_current_opportunities,
    "feed_quality": feeds.stream_feed_quality,
}


@pytest.fixture(scope="module")
def restarted(new_session, tmp_path_factory):
    """Run each stream twice, adding two files per table in between, and return result futures."""
    tables = generate_edge_case_tables()

    def run_with_restart(job, base_dir):
        spark = new_session({BATCH_BYTES_SETTING: "1", ROWS_PER_TASK_SETTING: "10"})
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for chunk_indices in ([0], [1, 2]):
            for table in ("leads", "opportunities", "opportunity_changes"):
                for chunk_index in chunk_indices:
                    append_raw_rows(
                        base_dir / "source", table, tables[table][chunk_index::3]
                    )
            result_df = job(spark, str(base_dir / "source"), str(base_dir / "target"))
        return result_df

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_with_restart, job, tmp_path_factory.mktemp(name))
            for name, job in STREAMS.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_result(restarted, awkward, name):
    assert_matches_sql(restarted[name].result(), awkward, build_statement(name))


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, target, stored):
    source = write_source(tmp_path, leads=[{"lead_id": "L1"}, {"lead_id": "L1"}])
    streaming_table = create_append_table(
        "seen",
        StagedStreams(Model(spark, source), Store(spark, target), "seen").leads(),
    )

    def failing_write(*args):
        if stored:
            streaming_table.write(*args)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(streaming_table, write=failing_write).run(target)
    append_raw_rows(source, "leads", [{"lead_id": "L1"}, {"lead_id": "L2"}])
    assert sorted(row.lead_id for row in streaming_table.run(target).collect()) == [
        "L1",
        "L2",
    ]


def test_hot_key_is_deduplicated_in_two_stages(new_session, tmp_path, target):
    spark = new_session({ROWS_PER_TASK_SETTING: "100"})
    for file_index in range(4):
        append_raw_rows(
            tmp_path,
            "leads",
            [{"lead_id": "copied"}] * 1_000 + [{"lead_id": f"L{file_index}"}],
        )
    store = Store(spark, target)
    query = create_append_table(
        "seen", StagedStreams(Model(spark, tmp_path), store, "seen").leads()
    ).start(target)
    query.awaitTermination()

    state_operators = query.lastProgress.stateOperators
    final_dropped, partial_dropped = (
        op.customMetrics["numDroppedDuplicateRows"] for op in state_operators
    )
    assert final_dropped <= 3 and partial_dropped + final_dropped == 3_999
    assert store.read("seen").count() == 5


def test_join_key_that_becomes_hot_after_start_is_spread_across_all_tasks(
    new_session, tmp_path, target
):
    spark = new_session(
        {
            ROWS_PER_TASK_SETTING: "50",
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    source = write_source(tmp_path / "source")
    assert feeds.stream_won_deal_value(spark, source, target).isEmpty()
    append_raw_rows(
        source, "leads", [lead(f"L{n}", link="chain") for n in range(3_000)]
    )
    assert feeds.stream_won_deal_value(spark, source, target).isEmpty()
    append_raw_rows(source, "opportunities", [won("chain", "2024-01-05")] * 2)
    deal_values_df = feeds.stream_won_deal_value(spark, source, target)

    rows_per_task = [
        count
        for _, count in deal_values_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == deal_values_df.distinct().count() == 3_000
    assert len(rows_per_task) == 6 and max(rows_per_task) < 1_200


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, tmp_path, target
):
    source = write_source(tmp_path)
    original_conf = spark.conf.getAll
    streaming_table = create_append_table(
        "seen", Model(spark, source).extracts.stream("leads")
    )
    query = streaming_table.start(target, every="1 second")
    try:
        query.processAllAvailable()
        append_raw_rows(source, "leads", [{"lead_id": "L1"}])
        for _ in range(2):
            query.processAllAvailable()
        assert Store(spark, target).read("seen").count() == 1
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
