"""Test full refreshes, resumed refreshes and queries against the stored warehouse."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from funnelworks import Model, Store
from funnelworks.analytics.unit_economics import won_deal_value
from funnelworks.functions.keywords import CHANNEL_RULES, REASON_RULES
from funnelworks.plans import tables
from funnelworks.plans.model import LAYERS, TABLES
from funnelworks.plans.refresh import (
    register_warehouse,
    build_tables,
    refresh_warehouse,
    refresh_with_rule_table,
    resume_refresh,
)
from funnelworks.quality.dates import UnreadableDates, strict_date_gate
from funnelworks.sources.schemas import EXTRACTS
from tests.builders import deal, append_raw_rows, rule, write_source
from tests.comparison import assert_same_rows
from tests.small_firm import SMALL_FIRM


@pytest.fixture(scope="module")
def warehouse(spark, awkward, small_firm, tmp_path_factory):
    """Build a warehouse from the edge-case data, then fully refresh it from the small-firm data."""
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_tables(Model(spark, awkward), store)
    relations = refresh_warehouse(spark, small_firm, store.root, strict=True).collect()
    return store, {row.relation: row.row_count for row in relations}


def test_full_refresh_overwrites_previous_build(spark, small_firm, warehouse):
    store, _ = warehouse
    model = Model(spark, small_firm)
    for table in TABLES:
        assert_same_rows(store.read(table).collect(), model[table].collect())


def test_refresh_writes_qa_counts(warehouse):
    store, _ = warehouse
    assert sorted(row.offending_rows for row in store.read("qa_report").collect()) == [
        0,
        1,
        1,
    ]


def test_sql_variables_change_report_window_without_extracts(
    new_session, warehouse, capsys
):
    reader = new_session()
    register_warehouse(Model(reader, "gone", Store(reader, warehouse[0].root)))
    assert reader.sql("SELECT opps FROM period_funnel").first().opps == 7
    reader.sql(
        "SET VAR report_start = DATE '2023-07-01', report_end = DATE '2023-12-31'"
    )
    assert reader.sql("SELECT opps FROM period_funnel").first().opps == 1

    reader.table("period_wins_by_source").explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "GreaterThanOrEqual(close_date,2023-07-01)" in pushed_filters[0]


def test_report_runs_on_warehouse_without_extracts(spark, small_firm, warehouse):
    deal_values_df = won_deal_value(spark, Model(spark, "gone", warehouse[0]))
    assert_same_rows(
        deal_values_df.collect(), won_deal_value(spark, small_firm).collect()
    )


def test_resume_reuses_committed_tables_and_ignores_partial_writes(
    spark, small_firm, target, warehouse
):
    store = Store(spark, target)
    build_tables(Model(spark, small_firm), store, through="typed")
    committed_paths = {
        table: store.only_folder(table) for table in LAYERS["staged"] + LAYERS["typed"]
    }
    spark.range(3).write.parquet(str(Path(target, "fact_lead", "data", "interrupted")))

    relations = resume_refresh(spark, small_firm, target).collect()

    assert {row.relation for row in relations if row.built_in_run == 1} == set(
        committed_paths
    )
    assert {row.built_in_run for row in relations} == {1, 2}
    assert {row.relation: row.row_count for row in relations} == warehouse[1]
    assert {
        table: store.only_folder(table) for table in committed_paths
    } == committed_paths


def test_resume_rebuilds_stale_tables_when_extracts_change(spark, tmp_path, target):
    source = write_source(tmp_path, **SMALL_FIRM)
    store = Store(spark, target)
    build_tables(Model(spark, source), store, through="staged")
    append_raw_rows(source, "opportunities", [deal("O9")])
    build_tables(Model(spark, source), store, through="staged", resume=True)
    assert store.read("stg_opportunities").count() == 9


def test_resume_detects_catalog_table_overwrite_with_same_row_count(
    spark, small_firm, target
):
    spark.sql("CREATE DATABASE reloaded")
    for table in EXTRACTS:
        Model(spark, small_firm).raw(table).write.saveAsTable(f"reloaded.{table}")
    store = Store(spark, target)
    build_tables(Model(spark, "catalog:reloaded"), store, through="staged")
    updated_df = (
        Model(spark, small_firm).raw("opportunities").replace("Closed Won", "On Hold")
    )
    updated_df.write.insertInto("reloaded.opportunities", overwrite=True)
    build_tables(Model(spark, "catalog:reloaded"), store, through="staged", resume=True)
    assert store.read("stg_opportunities").filter("stage_name = 'On Hold'").count() == 3


@pytest.mark.parametrize("idle_rules", [0, 150], ids=["few rules", "many rules"])
def test_rule_table_with_default_keywords_builds_same_warehouse(
    new_session, tmp_path, target, warehouse, idle_rules
):
    keywords = [("channel", *pair) for pair in CHANNEL_RULES]
    keywords += [("reason", *pair) for pair in REASON_RULES]
    keywords += [
        (rule_set, f"#{n}", "IDLE")
        for rule_set in ("channel", "reason")
        for n in range(idle_rules)
    ]
    rules = [
        rule(-n, rule_set, n, keyword.lower(), group)
        for n, (rule_set, keyword, group) in enumerate(keywords)
    ]
    source = write_source(tmp_path / "source", **SMALL_FIRM, keyword_rules=rules[::-1])
    spark = new_session()
    groups = refresh_with_rule_table(spark, source, target).collect()
    assert ("period_loss_reasons", "PRICE", 1, 4) in groups and (
        "cac_ltv",
        None,
        1,
        1,
    ) in groups
    for table in (
        "dim_channel",
        "dim_reason",
        "fact_opportunity",
        "funnel_daily",
        "cac_ltv",
    ):
        assert_same_rows(
            Store(spark, target).read(table).collect(),
            warehouse[0].read(table).collect(),
        )


def test_monthly_spend_also_writes_fact_spend(spark, small_firm, target):
    tables.monthly_spend(spark, small_firm, target)
    stored_rows = Store(spark, target).read("fact_spend").collect()
    assert sorted((row[0].month, *map(str, row[1:])) for row in stored_rows) == [
        (1, "1000.00", "3000.00", "2000.00", "6000.00"),
        (2, "2000.50", "1500.00", "0.00", "3500.50"),
        (3, "0.00", "0.00", "0.00", "0.00"),
        (4, "0.00", "400.00", "99.50", "499.50"),
    ]


def test_strict_refresh_quarantines_full_rows_and_aborts_build(spark, tmp_path, target):
    source = write_source(tmp_path, **SMALL_FIRM)
    store = Store(spark, target)
    append_raw_rows(
        source, "opportunities", [deal("O9", "Qualified", "next week", account_id="A9")]
    )
    with pytest.raises(
        UnreadableDates, match="'next week' in opportunities.created_date"
    ):
        refresh_warehouse(spark, source, target, strict=True)
    assert [
        row.account_id for row in store.read("quarantine_opportunities").collect()
    ] == ["A9"]
    assert not any(map(store.exists, TABLES))


def test_strict_date_validation_accepts_valid_extracts(spark, small_firm):
    assert strict_date_gate(spark, small_firm).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        tables.stg_leads,
        tables.stg_opportunities,
        tables.stg_advertising,
        tables.stg_compensation,
        tables.typed_leads,
        tables.typed_opportunities,
    ],
)
def test_strict_table_job_fails_on_unparseable_date(spark, awkward, target, job):
    with pytest.raises(SparkRuntimeException, match="Unreadable date"):
        job(spark, awkward, target, strict=True)
    assert not Store(spark, target).exists(job.__name__)
