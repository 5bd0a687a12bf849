"""Test publishing the warehouse through the catalog, gated releases and report views."""

from datetime import date

import pytest

from funnelworks import Model, Period, Store
from funnelworks.operators.staging import LEAD_DETAIL_COLUMNS
from funnelworks.plans import releases, views
from funnelworks.plans.catalog import (
    load_catalog,
    publish_warehouse_catalog,
    read_catalog,
)
from funnelworks.plans.model import LEAD_AND_SPEND_TABLES, TABLES
from funnelworks.plans.refresh import build_tables
from funnelworks.plans.releases import ReleaseManager, gated_release
from funnelworks.settings import REPORTING_PERIOD
from funnelworks.sources.schemas import LATER_OPPORTUNITIES
from tests.builders import deal, append_raw_rows, lead, write_source
from tests.comparison import assert_same_rows
from tests.plans import recorded_plans
from tests.small_firm import SMALL_FIRM

WINTER_PERIOD = Period(date(2024, 1, 10), date(2024, 2, 20))


@pytest.fixture(scope="module")
def reader(spark, new_session, empty, small_firm, tmp_path_factory):
    """Load the `sales` namespace twice and return a new session with no warehouse setup."""
    store = Store(spark, str(tmp_path_factory.mktemp("sales") / "a folder"))
    load_catalog(Model(spark, empty), store, "sales", REPORTING_PERIOD)
    load_catalog(Model(spark, small_firm), store, "sales", WINTER_PERIOD)
    return new_session({"spark.sql.session.timeZone": "Pacific/Kiritimati"})


def test_catalog_relations_have_expected_schema_and_rows(spark, small_firm, reader):
    model = Model(spark, small_firm)
    expected = {table: model[table] for table in TABLES}
    expected |= {
        name: report(model).over(WINTER_PERIOD)
        for name, report in views.PERIOD_REPORTS.items()
    }
    expected["funnel_monthly"] = views.funnel_monthly(spark, model)
    views.set_report_window(reader, REPORTING_PERIOD)
    for name, expected_df in expected.items():
        actual_df = reader.sql(f"SELECT * FROM sales.{name}")
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_period_view_prunes_partitions(reader, capsys):
    reader.table("sales.period_funnel").explain("formatted")
    (partition_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert ">= 2024-01-01" in partition_filters and "<= 2024-02-20" in partition_filters


def test_read_catalog_counts_all_tables_in_one_aggregation(reader, monkeypatch):
    queries, original_sql = [], reader.sql
    monkeypatch.setattr(
        reader, "sql", lambda query: queries.append(query) or original_sql(query)
    )
    relations = read_catalog(reader, "sales")

    expected = [
        (table, "table", reader.table(f"sales.{table}").count(), None)
        for table in TABLES
    ]
    assert relations[: len(TABLES)] == expected
    (query,) = queries
    plan = original_sql(query)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange SinglePartition") < len(TABLES)


def test_load_catalog_does_not_overwrite_managed_table(spark, small_firm, target):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.fact_lead")
    with pytest.raises(ValueError, match="taken.fact_lead"):
        load_catalog(
            Model(spark, small_firm), Store(spark, target), "taken", WINTER_PERIOD
        )
    assert spark.table("taken.fact_lead").count() == 3


def test_catalog_publish_stages_leads_once_per_run(new_session, awkward, target):
    spark = new_session()
    # Tables left in the target by a previous run must not be reused.
    build_tables(Model(spark, awkward), Store(spark, target), through="staged")
    with recorded_plans() as recorder, recorder.of(spark) as plans:
        publish_warehouse_catalog(spark, awkward, "two_loads", target)
    # Only staging reads lead email counts and opportunity notes, so these count staging scans.
    assert (
        plans.scans_of("sales_email_count"),
        plans.scans_of("closed_lost_notes_c"),
    ) == (1, 2)

    later_model = Model(spark, awkward).reading(opportunities=LATER_OPPORTUNITIES)
    reader = new_session()
    for table in TABLES:
        assert_same_rows(
            reader.table(f"two_loads.{table}").collect(), later_model[table].collect()
        )


def test_candidate_is_published_only_after_passing_checks(
    new_session, small_firm, tmp_path, monkeypatch
):
    def release_and_get_failures(limit_pct):
        findings = manager.release(model, candidate, limit_pct)
        return [finding[:3] for finding in findings if not finding.passed]

    def get_live_lead_counts():
        return (
            spark.table("period_funnel").first().leads,
            manager.live().read("fact_lead").count(),
        )

    spark = new_session()
    model = Model(spark, small_firm)
    manager = ReleaseManager(spark, str(tmp_path / "target"))
    baseline = manager.build(model)
    assert manager.live() is None
    manager.release(model, baseline, 0)
    updated_tables = {
        **SMALL_FIRM,
        "leads": [*SMALL_FIRM["leads"], lead("L7", "2024-03-01")],
    }
    candidate = manager.build(
        Model(spark, write_source(tmp_path / "later", **updated_tables))
    )

    assert release_and_get_failures(49) == [("leads", 2, 3)]
    with monkeypatch.context() as patch:
        violations_df = spark.sql(f"SELECT '{releases.GUARD_RAIL}', 1L")
        patch.setattr(releases, "standard_offences", lambda _: violations_df)
        assert release_and_get_failures(1_000) == [(releases.GUARD_RAIL, 1, 1)]
    assert get_live_lead_counts() == (2, 6)
    assert release_and_get_failures(50) == []
    assert get_live_lead_counts() == (3, 7)


def test_shared_tables_are_exactly_those_independent_of_opportunities(
    spark, small_firm
):
    model = Model(spark, small_firm)
    opportunity_files = set(model.raw("opportunities").inputFiles())
    independent_tables = {
        table
        for table in TABLES
        if opportunity_files.isdisjoint(model[table].inputFiles())
    }
    assert independent_tables == set(LEAD_AND_SPEND_TABLES)


def test_initial_release_stages_leads_once_for_both_warehouses(
    new_session, awkward, target
):
    spark = new_session()
    with recorded_plans() as recorder, recorder.of(spark) as plans:
        findings = gated_release(spark, awkward, target, limits_pct=[1_000]).collect()
    # Only staging reads lead email counts and opportunity notes, so these count staging scans.
    assert (
        plans.scans_of("sales_email_count"),
        plans.scans_of("closed_lost_notes_c"),
    ) == (1, 2)

    assert all(finding.passed for finding in findings)
    live_store = Store(spark, ReleaseManager(spark, target).live().root)
    later_model = Model(spark, awkward).reading(opportunities=LATER_OPPORTUNITIES)
    for table in TABLES:
        assert_same_rows(live_store.read(table).collect(), later_model[table].collect())
        files = live_store.read(table).inputFiles()
        assert all(
            live_store.root in file or f"{target}/shared/" in file for file in files
        )


def test_metrics_are_read_once_per_warehouse_and_after_each_release_attempt(
    new_session, tmp_path, target, monkeypatch
):
    def figures_spy(model, warehouse, period):
        queried_roots.append(warehouse.root)
        return original_figures(model, warehouse, period)

    queried_roots = []
    original_figures = releases.figures
    monkeypatch.setattr(releases, "figures", figures_spy)
    later_rows = [*SMALL_FIRM["opportunities"], deal(None, created="2024-03-01")]
    source = write_source(
        tmp_path / "source", **SMALL_FIRM, opportunities_later=later_rows
    )
    findings = (
        gated_release(new_session(), source, target).filter("metric = 'opps'").collect()
    )

    assert findings == [(1, "opps", 7, 8, False, 7), (20, "opps", 7, 8, True, 8)]
    baseline, candidate = dict.fromkeys(queried_roots)
    assert queried_roots == [baseline, candidate, baseline, candidate]


def test_leads_appended_between_builds_appear_only_in_second_build(
    spark, tmp_path, target
):
    source = write_source(tmp_path / "source", **SMALL_FIRM)
    manager = ReleaseManager(spark, target)
    shared_store = manager.new_shared_store()
    first_build = manager.build(Model(spark, source), shared_store)
    append_raw_rows(source, "leads", [lead("L7", "2024-03-01")])
    second_build = manager.build(Model(spark, source), shared_store)
    assert [
        store.read("fact_lead").count() for store in (first_build, second_build)
    ] == [6, 7]


def test_lead_deduplication_uses_detail_columns_without_shuffling_them(
    new_session, tmp_path, target
):
    variants = [
        lead(
            lead_id,
            "2024-03-01",
            **{column: 1 if column.endswith("_count") else "['a']"},
        )
        for lead_id in ("L1", None)
        for column in LEAD_DETAIL_COLUMNS
    ]
    reformatted_duplicate = lead("L1", "0024-03-01", cuisine_types='[ "a" ]')
    leads = [*variants, *variants, reformatted_duplicate, lead(None), lead(None)]
    spark = new_session()
    source = write_source(tmp_path / "source", leads=leads)
    with recorded_plans() as recorder, recorder.of(spark) as plans:
        views.publish_report_views(spark, source, target)

    stored_rows = Store(spark, target).read("fact_lead").collect()
    assert len(stored_rows) == len(variants) + 1
    assert_same_rows(stored_rows, Model(spark, source)["fact_lead"].collect())
    aggregate_nodes = "".join(
        line for line in plans.text.splitlines() if "Aggregate" in line
    )
    assert "lead_id#" in aggregate_nodes
    assert [
        column for column in LEAD_DETAIL_COLUMNS if f"{column}#" in aggregate_nodes
    ] == []
