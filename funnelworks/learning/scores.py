"""Predict lead conversion and deal win probabilities using logistic regression.

To avoid target leakage, features exclude status, stage and sales activity.
To score new rows later, pass their features and the result of `saved.load_model` to `with_score`.
"""

from collections.abc import Collection
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.lifecycle import CLOSED, DEMO_SET, OUTCOME, WON
from funnelworks.functions.sqltext import literal
from funnelworks.learning.features import (
    FOOTPRINT_FEATURES,
    LIST_ITEMS,
    SALES,
    round_prediction,
    build_feature_stages,
    words,
)
from funnelworks.learning.saved import load_model, save_model
from funnelworks.operators.frames import (
    derive,
    project,
    union_by_name,
    summarize,
    with_grand_totals,
)
from funnelworks.operators.skew import HotKeys, salted_join
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import TRAINING_CUTOFF
from funnelworks.sources.scratch import materialize
from funnelworks.sources.store import Store

LEAD_MODEL = "lead_conversion"
DEAL_MODEL = "opportunity_win"

_CONVERTED = "converted_opportunity_id IS NOT NULL"

_LEAD_NUMERIC_FEATURES = {**SALES, **FOOTPRINT_FEATURES}
_DEAL_NUMERIC_FEATURES = {
    "has_demo": f"double({DEMO_SET})",
    "has_leads": "double(log_sales IS NOT NULL)",
    **{name: f"coalesce({name}, 0)" for name in _LEAD_NUMERIC_FEATURES},
}


def with_lead_features(staged_leads_df: DataFrame) -> DataFrame:
    """Add the conversion model's features: restaurant size and tokens from the list columns."""
    return derive(staged_leads_df, **_LEAD_NUMERIC_FEATURES, tokens=LIST_ITEMS)


def with_deal_features(
    details_df: DataFrame, staged_leads_df: DataFrame, hot_ids: HotKeys | None = None
) -> DataFrame:
    """Add the win model's features: source, business issue, demo and averaged lead features."""
    lead_averages_df = summarize(
        staged_leads_df.filter("converted_opportunity_id IS NOT NULL"),
        "converted_opportunity_id AS opportunity_id",
        **{name: f"avg({expr})" for name, expr in _LEAD_NUMERIC_FEATURES.items()},
    )
    tokens = f"concat({words('source_channel', 'source:')}, {words('business_issue_c', 'issue:')})"
    enriched_df = salted_join(
        details_df, lead_averages_df, ["opportunity_id"], "left", hot_ids
    )
    return derive(enriched_df, **_DEAL_NUMERIC_FEATURES, tokens=tokens)


def fit_classifier(
    train_df: DataFrame, numeric_columns: Collection[str], label: str
) -> PipelineModel:
    """Fit a logistic regression for the `label` condition on `tokens` and `numeric_columns`."""
    # One dummy row per class lets the fit succeed if the training set lacks one or both classes.
    dummy_df = project(
        train_df.sparkSession.range(2, numPartitions=1),
        **dict.fromkeys(numeric_columns, "0D"),
        tokens="CAST(array() AS ARRAY<STRING>)",
        label="double(id)",
    )
    labeled_df = union_by_name(
        project(train_df, *numeric_columns, "tokens", label=f"double({label})"),
        dummy_df,
    )
    regression = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    return Pipeline(stages=[*build_feature_stages(numeric_columns), regression]).fit(
        labeled_df
    )


def with_score(features_df: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add `score`, the predicted probability of the positive class."""
    scored_df = classifier.transform(features_df).withColumn(
        "chances", vector_to_array("probability")
    )
    return project(
        scored_df, *features_df.columns, score=round_prediction("chances[1]")
    )


def compute_calibration(scored_df: DataFrame, outcome: str, bands: int) -> DataFrame:
    """Compare predicted and observed rates of the `outcome` condition in equal-width `score` bands.

    `z_score` is the difference in standard errors; beyond about 3, it is unlikely to be noise.
    `lift` is the ratio of a band's observed rate to the overall rate.
    """
    expected = "sum(score)"
    observed = f"count_if({outcome})"
    bands_df = summarize(
        scored_df,
        f"least(floor(score * {bands:d}), {bands:d} - 1) / {bands:d} AS min_score",
        scored="count(*)",
        observed=observed,
        predicted_rate=f"{expected} / count(*)",
        observed_rate=f"{observed} / count(*)",
        z_score=f"try_divide({observed} - {expected}, sqrt(sum(score * (1 - score))))",
    )
    with_totals_df = with_grand_totals(
        bands_df, overall_rate="sum(observed) / sum(scored)"
    )
    return project(
        with_totals_df,
        *bands_df.columns,
        lift="try_divide(observed_rate, overall_rate)",
    )


def lead_conversion_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on leads submitted before `cutoff`, save the model, and score all other leads."""
    features_df = with_lead_features(open_model(spark, source)["stg_leads"])
    output_columns = ("lead_id", "form_submission_date")
    leads_df = materialize(
        project(
            features_df,
            *output_columns,
            *_LEAD_NUMERIC_FEATURES,
            "tokens",
            converted=_CONVERTED,
        )
    )
    is_train = f"(form_submission_date < {literal(cutoff)})"
    classifier = fit_classifier(
        leads_df.filter(is_train), _LEAD_NUMERIC_FEATURES, "converted"
    )
    save_model(Store(spark, target), LEAD_MODEL, classifier)
    scored_df = with_score(leads_df.filter(f"{is_train} IS NOT TRUE"), classifier)
    return scored_df.selectExpr(*output_columns, "converted", "score")


def lead_score_calibration(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    bands: int = 20,
    trained_in: str | None = None,
) -> DataFrame:
    """Compare predicted and observed conversion rates for leads submitted on or after `cutoff`.

    Evaluates the model saved in the `trained_in` target if given; otherwise trains a new one.
    """
    if trained_in:
        leads_df = derive(
            with_lead_features(open_model(spark, source)["stg_leads"]),
            converted=_CONVERTED,
        )
        scored_df = with_score(
            leads_df, load_model(Store(spark, trained_in), LEAD_MODEL)
        )
    else:
        scored_df = lead_conversion_scores(spark, source, cutoff=cutoff)
    recent_df = scored_df.filter(f"form_submission_date >= {literal(cutoff)}")
    return compute_calibration(recent_df, "converted", bands)


def opportunity_win_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on deals closed before `cutoff`, save the model, and score all other deals."""
    model = open_model(spark, source)
    hot_ids = model.hot("opportunities", "opportunity_id")
    features_df = with_deal_features(
        model.opportunity_details(), model["stg_leads"], hot_ids
    )
    output_columns = ("opportunity_id", "close_date")
    deals_df = materialize(
        features_df.selectExpr(
            *output_columns, "stage_name", *_DEAL_NUMERIC_FEATURES, "tokens"
        )
    )
    is_train = f"({CLOSED} AND close_date < {literal(cutoff)})"
    classifier = fit_classifier(deals_df.filter(is_train), _DEAL_NUMERIC_FEATURES, WON)
    save_model(Store(spark, target), DEAL_MODEL, classifier)
    scored_df = with_score(deals_df.filter(f"{is_train} IS NOT TRUE"), classifier)
    return scored_df.selectExpr(*output_columns, f"{OUTCOME} AS outcome", "score")
