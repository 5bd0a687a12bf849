"""Test that quality checks flag a corrupted funnel, since passing on valid data proves little."""

import pytest

from funnelworks import Model
from funnelworks.operators import rules
from funnelworks.operators.frames import derive
from funnelworks.quality import checks
from funnelworks.quality.profiles import find_heavy_hitters
from tests.builders import deal, write_source


@pytest.fixture
def damaged(spark, small_firm):
    """Return the small-firm model with `opp_created` and `demos_held` doubled in `funnel_daily`."""
    model = Model(spark, small_firm)
    overrides = {column: f"2 * {column}" for column in ("opp_created", "demos_held")}
    return model.using(funnel_daily=derive(model["funnel_daily"], **overrides))


def test_corrupted_funnel_is_flagged_only_at_affected_grain(spark, damaged):
    violations_df = checks.qa_held_all_grains(spark, damaged).select(
        "grain", "violations"
    )
    assert dict(violations_df.collect()) == {"daily": 4, "monthly": 0, "period": 0}


def test_corrupted_funnel_fails_reconciliation(spark, damaged):
    reconciliation_df = checks.mart_reconciliation(spark, damaged).filter(
        "mart = 'funnel_daily'"
    )
    assert reconciliation_df.collect() == [("funnel_daily", 16, 8, 8)]


def test_qa_report_flags_demos_held_exceeding_demos_set(spark, tmp_path, monkeypatch):
    unbooked_demo = deal(
        "O1", "Demo Held", "2024-01-03", demo_time="2024-01-08 15:00:00"
    )
    source = write_source(tmp_path, opportunities=[unbooked_demo])
    monkeypatch.setattr(rules, "DEMO_SET", "demo_set_date IS NOT NULL")
    assert dict(checks.qa_report(spark, source).collect())["held_exceeds_set"] == 1
    violations_df = spark.table("qa_held_exceeds_set").select("demos_set", "demos_held")
    assert violations_df.collect() == [(0, 1)]


def test_finds_heavy_hitters_regardless_of_partition_distribution(spark):
    text_expr = """CASE WHEN id < 1000 THEN 'early' WHEN id % 99 = 0 THEN 'spread'
        WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END AS text"""
    heavy_hitters_df = find_heavy_hitters(
        spark.range(100_000, numPartitions=7).selectExpr(text_expr), 0.01
    )
    assert sorted(heavy_hitters_df.collect()) == [
        ("text", "early", 1_000, 100_000),
        ("text", "spread", 1_000, 100_000),
    ]
