"""Estimate restaurant sales and cluster similar restaurants."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from funnelworks.functions.sqltext import literal
from funnelworks.learning.features import (
    FOOTPRINT_FEATURES,
    LIST_ITEMS,
    LOCATIONS,
    round_prediction,
    build_feature_stages,
)
from funnelworks.operators.frames import derive, project, union_by_name, summarize
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import TRAINING_CUTOFF
from funnelworks.sources.scratch import materialize

# Clamp log predictions so that estimates are positive and finite for any input.
_MAX_LOG_SALES = 700


def fit_sales_model(train_df: DataFrame) -> PipelineModel:
    """Regress the log of positive `predicted_sales` on the footprint features and `tokens`."""
    # A dummy row with negligible weight lets the fit succeed on an empty training set.
    dummy_df = project(
        train_df.sparkSession.range(1, numPartitions=1),
        **dict.fromkeys(FOOTPRINT_FEATURES, "0D"),
        tokens="CAST(array() AS ARRAY<STRING>)",
        label="0D",
        weight="1e-9",
    )
    labeled_df = project(
        train_df,
        *FOOTPRINT_FEATURES,
        "tokens",
        label="ln(predicted_sales)",
        weight="1D",
    )
    regression = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    return Pipeline(stages=[*build_feature_stages(FOOTPRINT_FEATURES), regression]).fit(
        union_by_name(labeled_df, dummy_df)
    )


def estimate_sales(staged_leads_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate sales for leads missing `predicted_sales` and for the holdout set."""
    leads_df = materialize(
        project(
            staged_leads_df.filter("predicted_sales IS NULL OR predicted_sales > 0"),
            "lead_id",
            "predicted_sales",
            **FOOTPRINT_FEATURES,
            tokens=LIST_ITEMS,
            wanted=f"predicted_sales IS NULL OR form_submission_date >= {literal(cutoff)}",
        )
    )
    sales_model = fit_sales_model(leads_df.filter("wanted IS NOT TRUE"))
    log_sales = round_prediction(
        f"greatest(least(prediction, {_MAX_LOG_SALES}), -{_MAX_LOG_SALES})"
    )
    return project(
        sales_model.transform(leads_df.filter("wanted")),
        "lead_id",
        "predicted_sales",
        estimated_sales=f"exp({log_sales})",
    )


def segment(staged_leads_df: DataFrame, segments: int, seed: int) -> DataFrame:
    """Cluster leads with positive sales using k-means on four standardized log features."""
    leads_df = materialize(
        project(
            staged_leads_df.filter("predicted_sales > 0"),
            "lead_id",
            "predicted_sales",
            locations=LOCATIONS,
            marketplaces="size(marketplaces_used)",
            ordering_tools="size(online_ordering_used)",
        )
    )
    log_features = {
        name: f"log1p({name})" for name in leads_df.columns if name != "lead_id"
    }
    feature_stats = summarize(
        leads_df,
        **{
            name: f"struct(min({x}) < max({x}), avg({x}), stddev_pop({x}))"
            for name, x in log_features.items()
        },
    ).first()
    scaled_features = [
        f"({x} - {literal(mean)}) / {literal(stddev)}"
        for x, (has_variance, mean, stddev) in zip(
            log_features.values(), feature_stats, strict=True
        )
        if has_variance
    ]
    if not scaled_features:
        return derive(leads_df, segment="0")
    features_df = leads_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_features)})"))
    )
    kmeans = KMeans(
        k=segments, seed=seed, tol=0.02, maxIter=40, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def impute_predicted_sales(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate monthly sales for leads that lack a prediction, instead of valuing them at zero.

    Leads with known sales and a form submitted on or after `cutoff` are held out of training and
    also estimated, so the output can be used to evaluate the model.
    """
    return estimate_sales(open_model(spark, source)["stg_leads"], cutoff)


def lead_segments(
    spark: SparkSession, source: Source, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Segment leads by size and digital footprint for targeting."""
    return segment(open_model(spark, source)["stg_leads"], segments, seed)
