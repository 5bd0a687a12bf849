"""Validate sketch estimates and samples against exact results."""

import math
from collections import defaultdict
from datetime import date

import pytest

from funnelworks import DealValue, Model
from funnelworks.analytics import estimates
from funnelworks.functions.lifecycle import OUTCOME


def test_approx_distinct_accounts_on_edge_case_data(spark, awkward):
    accounts_by_group = defaultdict(list)
    for row in (
        Model(spark, awkward)
        .opportunities()
        .filter("opp_start_date IS NOT NULL")
        .collect()
    ):
        month = row.opp_start_date.replace(day=1)
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            accounts_by_group[*period, row.channel_group].append(row.account_id)

    estimated = estimates.approx_distinct_accounts(spark, awkward).collect()

    assert {row[:3] for row in estimated} == set(accounts_by_group)
    for row in estimated:
        assert row.opportunities == len(accounts_by_group[row[:3]])
        assert row.approx_accounts == len(set(accounts_by_group[row[:3]]) - {None})


def test_merged_sketches_count_recurring_accounts_once_per_year(spark):
    deals_df = spark.range(600_000).selectExpr(
        "make_date(2024, 1 + id % 12, 5) AS opp_start_date",
        "'SEARCH' AS channel_group",
        "string(id DIV 12) AS account_id",
    )
    rows = estimates.merge_sketches(estimates.account_sketches(deals_df)).collect()
    assert [row.approx_accounts for row in rows] == pytest.approx(
        [50_000] * 14, rel=0.03
    )


def test_quantiles_are_exact_for_low_volume_months(spark, awkward):
    ltv_by_month = defaultdict(list)
    for lead in Model(spark, awkward)["fact_lead"].collect():
        month = lead.form_submission_date and lead.form_submission_date.replace(day=1)
        ltv_by_month[month].append(12 * (500 + 0.05 * lead.predicted_sales))

    estimated = estimates.approx_ltv_quantiles(spark, awkward).collect()

    assert len(estimated) == 4 * len(ltv_by_month)
    for month, pct, lead_count, estimate in estimated:
        assert lead_count == len(ltv_by_month[month])
        assert estimate == pytest.approx(
            sorted(ltv_by_month[month])[math.ceil(pct * lead_count / 100) - 1]
        )


def test_quantile_rank_error_is_within_tolerance_for_high_volume_month(spark):
    leads_df = spark.range(300_000).selectExpr(
        "DATE '2024-01-09' AS form_submission_date",
        "double(id * 7919 % 300000) AS predicted_sales",
    )
    rows = estimates.compute_ltv_quantiles(
        leads_df, DealValue(fee=0, take_rate=1, months=1)
    ).collect()
    assert {row.month for row in rows} == {date(2024, 1, 1)}
    assert all(abs(row.approx_ltv_12m - 3_000 * row.pct) <= 300 for row in rows)


def test_audit_sample_meets_quota_for_every_stratum(spark, awkward):
    strata = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    deals_df = (
        Model(spark, awkward).opportunities().filter("opportunity_id IS NOT NULL")
    )
    for row in deals_df.selectExpr(
        "channel_group", OUTCOME, "opportunity_id"
    ).collect():
        strata[row[:2]].add(row.opportunity_id)
    for row in estimates.audit_sample(spark, awkward, size=4).collect():
        samples_by_stratum[row[:2]].append(row)

    assert set(samples_by_stratum) == set(strata)
    for stratum, population_ids in strata.items():
        rows = samples_by_stratum[stratum]
        assert len({row.opportunity_id for row in rows} & population_ids) == len(rows)
        assert len(rows) == min(4, len(population_ids))
        assert {row.stratum_size for row in rows} == {len(population_ids)}
        assert sum(row.weight for row in rows) == pytest.approx(len(population_ids))


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    deals_df = spark.range(40_000).selectExpr(
        "string(id) AS opportunity_id",
        "string(id % 40) AS channel_group",
        "'NEW' AS stage_name",
    )

    def collect_sample_ids(df, seed):
        sample_df = estimates.stratified_sample(df, 25, seed)
        return sorted(int(row.opportunity_id) for row in sample_df.collect())

    ids = collect_sample_ids(deals_df, seed=1)
    assert sum(ids) / len(ids) / 40_000 == pytest.approx(
        0.5, abs=1 / math.sqrt(len(ids))
    )
    assert collect_sample_ids(deals_df.union(deals_df).repartition(3), seed=1) == ids
    assert len(set(collect_sample_ids(deals_df, seed=2)) & set(ids)) < 60
