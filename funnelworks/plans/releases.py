"""Atomic releases of a rebuilt warehouse, gated on metric validation (write-audit-publish).

Each candidate is built in its own directory. A small pointer file identifies the live one, so
readers see all relations from a single release, and never a failed or incomplete candidate:

    <target>/candidates/<id>/<table>/...
    <target>/releases/0000000001.txt

Two candidates built by the same job share their lead and spend tables. Those files are stored in
`<target>/shared/<id>`, so that neither candidate depends on the other's directory.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.economics import MONEY_TOTAL_TYPE
from funnelworks.operators.frames import create_literal_df, project, union_by_name
from funnelworks.plans.model import Model, Source, open_model
from funnelworks.plans.refresh import register_warehouse, build_tables
from funnelworks.plans.views import PERIOD_REPORTS
from funnelworks.quality.checks import standard_offences
from funnelworks.settings import REPORTING_PERIOD, Period
from funnelworks.sources.files import Folder
from funnelworks.sources.schemas import LATER_OPPORTUNITIES
from funnelworks.sources.scratch import new_scratch_path
from funnelworks.sources.store import Store

log = logging.getLogger(__name__)

# Metrics that must stay within the drift threshold, keyed by the view that reports them.
MONITORED_METRICS = {
    "period_funnel": (
        "leads",
        "opps",
        "demos_set",
        "demos_held",
        "closed_won",
        "closed_lost",
    ),
    "period_spend_cac": ("wins", "total_spend"),
}

# The blocking QA check, which must have no violations, and the informational one.
GUARD_RAIL = "held_exceeds_set"
ADVISORY = "opp_start_lt_created"


class MetricComparison(NamedTuple):
    """The result of comparing one metric between a candidate and the live warehouse."""

    metric: str
    live_value: Decimal
    candidate_value: Decimal
    passed: bool


class ReleaseManager:
    """Manages the candidates and releases under one target directory."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, target or new_scratch_path(spark))

    def live(self) -> Store | None:
        """Return the live warehouse, or None if nothing has been released."""
        latest_file = self._folder.last_name("releases/*.txt")
        return latest_file and self._candidate(
            self._folder.read_text(f"releases/{latest_file}")
        )

    def new_shared_store(self) -> Store:
        """Create an empty store for the lead and spend tables shared between candidates."""
        return Store(self._spark, self._folder.path(f"shared/{uuid4().hex}"))

    def build(self, model: Model, shared: Store | None = None) -> Store:
        """Build all tables as a new candidate that is not yet visible to readers."""
        candidate = self._candidate(uuid4().hex)
        build_tables(model, candidate, shared=shared)
        return candidate

    def release(
        self,
        model: Model,
        candidate: Store,
        limit_pct: int,
        period: Period = REPORTING_PERIOD,
        known: Mapping[str, dict[str, Decimal]] | None = None,
    ) -> list[MetricComparison]:
        """Validate a candidate and promote it to live if all checks pass.

        The first release has no baseline, so only the `GUARD_RAIL` check can block it.
        `known` holds precomputed `figures` results for `period`, keyed by warehouse root.
        """
        latest_file = self._folder.last_name("releases/*.txt") or "0.txt"
        live_store = self.live()
        known = known or {}
        candidate_metrics = known.get(candidate.root) or figures(
            model, candidate, period
        )
        baseline = (
            (known.get(live_store.root) or figures(model, live_store, period))
            if live_store
            else candidate_metrics
        )
        results = [
            MetricComparison(
                metric,
                baseline[metric],
                value,
                _passes_threshold(metric, baseline[metric], value, limit_pct),
            )
            for metric, value in candidate_metrics.items()
        ]
        if failed_metrics := [result.metric for result in results if not result.passed]:
            log.warning(
                "Holding back %s because of %s",
                candidate.root,
                ", ".join(failed_metrics),
            )
        else:
            # Publishing fails if another job has released since the comparison began.
            version = int(latest_file.removesuffix(".txt")) + 1
            self._folder.publish_text(
                f"releases/{version:010d}.txt", candidate.root.split("/")[-1]
            )
            register_warehouse(replace(model, warehouse=candidate, given={}), period)
        return results

    def _candidate(self, name: str) -> Store:
        return Store(self._spark, self._folder.path(f"candidates/{name}"))


def figures(model: Model, warehouse: Store, period: Period) -> dict[str, Decimal]:
    """Compute the ten release validation metrics for a built warehouse, treating nulls as 0."""
    warehouse_model = replace(model, warehouse=warehouse, given={})
    report_dfs = (
        PERIOD_REPORTS[view](warehouse_model)
        .over(period)
        .unpivot([], columns, "metric", "value")
        for view, columns in MONITORED_METRICS.items()
    )
    checks_df = standard_offences(warehouse_model).toDF("metric", "value")
    metrics_df = union_by_name(
        *report_dfs, checks_df.filter(checks_df.metric.isin(GUARD_RAIL, ADVISORY))
    )
    value_expr = f"CAST(coalesce(value, 0) AS {MONEY_TOTAL_TYPE})"
    return dict(project(metrics_df, "metric", value=value_expr).collect())


def gated_release(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period: Period = REPORTING_PERIOD,
    extract: str = LATER_OPPORTUNITIES,
    limits_pct: Sequence[int] = (1, 20),
) -> DataFrame:
    """Rebuild the warehouse from a new opportunity `extract` and release it if validation passes.

    If nothing is live yet, a build from the default extracts is released first. One release is then
    attempted per threshold. Returns each attempt's comparisons and the live values after it.
    """
    model = open_model(spark, source)
    manager = ReleaseManager(spark, target)
    shared_store, metrics_cache = None, {}
    if manager.live() is None:
        shared_store = manager.new_shared_store()
        initial_candidate = manager.build(model, shared_store)
        metrics_cache[initial_candidate.root] = figures(
            model, initial_candidate, period
        )
        manager.release(model, initial_candidate, 0, period, metrics_cache)
    candidate = manager.build(model.reading(opportunities=extract), shared_store)
    rows = []
    metrics_cache[candidate.root] = figures(model, candidate, period)
    for limit_pct in limits_pct:
        results = manager.release(model, candidate, limit_pct, period, metrics_cache)
        # Always reread the live metrics; they are the baseline for the next attempt.
        live_store = manager.live()
        live_metrics = metrics_cache[live_store.root] = figures(
            model, live_store, period
        )
        rows += [
            (limit_pct, *result, live_metrics[result.metric]) for result in results
        ]
    return create_literal_df(
        spark,
        rows,
        limit_pct="INT",
        metric="STRING",
        live_value=MONEY_TOTAL_TYPE,
        candidate_value=MONEY_TOTAL_TYPE,
        passed="BOOLEAN",
        served_value=MONEY_TOTAL_TYPE,
    )


def _passes_threshold(
    metric: str, baseline: Decimal, candidate: Decimal, limit_pct: int
) -> bool:
    if metric == GUARD_RAIL:
        return candidate == 0
    abs_diff = abs(Fraction(candidate) - Fraction(baseline))
    return metric == ADVISORY or 100 * abs_diff <= limit_pct * abs(Fraction(baseline))
