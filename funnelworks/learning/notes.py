"""Predict a lost deal's reason group from the sales rep's notes using naive Bayes."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.keywords import OTHER
from funnelworks.functions.lifecycle import LOST
from funnelworks.functions.sqltext import literal, literals
from funnelworks.learning.features import words
from funnelworks.operators.frames import derive, project
from funnelworks.plans.model import Source, open_model
from funnelworks.settings import TRAINING_CUTOFF
from funnelworks.sources.scratch import materialize

_TERM_BUCKETS = 2**14

# Most hash buckets are empty, so the default smoothing of 1 would overwhelm the small classes.
_SMOOTHING = 0.05

# The unigrams and bigrams of a note.
_TERMS = "concat(words, transform(words, (word, n) -> concat_ws(' ', word, get(words, n + 1))))"


def predict_groups(train_df: DataFrame, notes_df: DataFrame) -> DataFrame:
    """Train on the `known_group` labels in `train_df` and add `predicted_group` to `notes_df`.

    Both inputs need a `words` column. If there are no training rows, every note is assigned OTHER.
    """
    groups = sorted(
        group for (group,) in train_df.select("known_group").distinct().collect()
    )
    if not groups:
        return derive(notes_df, predicted_group=literal(OTHER))
    group_array = f"array({literals(groups)})"
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_TERM_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    labeled_df = project(
        train_df, terms=_TERMS, label=f"array_position({group_array}, known_group) - 1"
    )
    predictions_df = (
        Pipeline(stages=stages)
        .fit(labeled_df)
        .transform(derive(notes_df, terms=_TERMS))
    )
    return project(
        predictions_df,
        *notes_df.columns,
        predicted_group=f"get({group_array}, int(prediction))",
    )


def loss_reason_from_notes(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Infer the reason group of lost deals from their notes alone.

    Trains on lost deals that have a reason and closed before `cutoff`, then predicts the rest.
    Output rows with a `known_group` can be used to measure accuracy.
    """
    lost_df = open_model(spark, source).opportunity_details().filter(LOST)
    notes_df = materialize(
        project(
            lost_df.filter("closed_lost_notes_c IS NOT NULL"),
            "opportunity_id",
            "close_date",
            known_group="if(lost_reason <> '', loss_reason_group, NULL)",
            words=words("closed_lost_notes_c"),
        )
    )
    is_train = f"(known_group IS NOT NULL AND close_date < {literal(cutoff)})"
    return predict_groups(
        notes_df.filter(is_train), notes_df.filter(f"{is_train} IS NOT TRUE")
    ).drop("words")
