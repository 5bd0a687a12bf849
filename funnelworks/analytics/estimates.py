"""Sketches and samples that trade bounded error for much smaller results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from funnelworks.analytics.leads import FORM_MONTH
from funnelworks.functions.lifecycle import OUTCOME, START_MONTH
from funnelworks.functions.sqltext import literals
from funnelworks.operators.frames import derive, project, summarize, build_sum_measures
from funnelworks.operators.ranking import top_n_per_group
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import DealValue
from funnelworks.sources.store import Store

PERCENTILES = (10, 50, 90, 99)

# 2^14 buckets: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def account_sketches(opportunities: DataFrame) -> DataFrame:
    """Count rows and build a HyperLogLog sketch of accounts per start month and channel group."""
    # Hash the id so that empty strings are counted; the sketch would otherwise skip them.
    account_hash = "if(account_id IS NULL, NULL, xxhash64(account_id))"
    return summarize(
        opportunities.filter("opp_start_date IS NOT NULL"),
        f"{START_MONTH} AS month",
        "channel_group",
        opportunities="count(*)",
        accounts=f"hll_sketch_agg({account_hash}, {_SKETCH_BITS})",
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct accounts per month, per year and overall from monthly sketches."""
    return summarize(
        derive(sketches, grain="explode(array('month', 'year', 'all'))"),
        "grain",
        "if(grain = 'all', NULL, trunc(month, grain)) AS period_start",
        "channel_group",
        **build_sum_measures("opportunities"),
        approx_accounts="hll_sketch_estimate(hll_union_agg(accounts))",
    )


def compute_ltv_quantiles(leads: DataFrame, deal_value: DealValue) -> DataFrame:
    """Compute approximate percentiles of potential lead lifetime value per submission month."""
    quantiles = literals(pct / 100 for pct in PERCENTILES)
    ltv_expr = deal_value.lifetime_value("predicted_sales")
    monthly = summarize(
        leads,
        FORM_MONTH,
        leads="count(*)",
        estimates=f"approx_percentile({ltv_expr}, array({quantiles}), {_PERCENTILE_ACCURACY})",
    )
    percentile_map = f"map_from_arrays(array({literals(PERCENTILES)}), estimates)"
    exploded = monthly.selectExpr(
        "*", f"explode({percentile_map}) AS (pct, approx_ltv_12m)"
    )
    return exploded.selectExpr("month", "pct", "leads", "approx_ltv_12m")


def stratified_sample(opportunities: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `size` opportunity ids per channel group and outcome.

    Ids are ordered by a seeded hash, so the sample does not depend on row order or partitioning.
    `weight` is the sampling weight: the number of ids that each sampled id represents.
    """
    population = project(
        opportunities.filter("opportunity_id IS NOT NULL"),
        "opportunity_id",
        stratum=f"struct(channel_group, {OUTCOME} AS outcome)",
    ).distinct()
    hash_order = f"xxhash64(bigint({seed:d}), stratum, opportunity_id), opportunity_id"
    sampled = top_n_per_group(population, ["stratum"], hash_order, size, "draw")
    # Small enough to broadcast: three rows per channel group that the keyword rules can assign.
    stratum_sizes = broadcast(summarize(population, "stratum", stratum_size="count(*)"))
    return project(
        sampled.join(stratum_sizes, "stratum"),
        "stratum.*",
        "opportunity_id",
        "stratum_size",
        weight=f"stratum_size / least(stratum_size, {size:d})",
    )


def approx_distinct_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store monthly account sketches, and estimate distinct accounts at three grains from them."""
    sketches = account_sketches(open_model(spark, source).opportunities())
    return merge_sketches(Store(spark, target).replace("account_sketches", sketches))


def approx_ltv_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distribution of potential lifetime value among each month's leads."""
    model = open_model(spark, source)
    return compute_ltv_quantiles(model["fact_lead"], model.value)


def audit_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample per channel group and outcome, to audit against the CRM."""
    return stratified_sample(
        open_model(spark, source).with_repeats().opportunities(), size, seed
    )
