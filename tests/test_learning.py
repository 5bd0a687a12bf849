"""Test models for holdout accuracy, edge-case and missing data handling, and target leakage."""

import math
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from funnelworks import Model, Store
from funnelworks.learning import forecast, keywords, notes, restaurants, scores
from funnelworks.learning.saved import load_model
from funnelworks.operators.frames import derive
from tests.builders import deal, append_raw_rows, make_df, rule, write_source
from tests.comparison import assert_same_rows

RECENT_FORM = "(form_submission_date < DATE '2024-01-01') IS NOT TRUE"
RECENT_CLOSE = "(close_date < DATE '2024-01-01') IS NOT TRUE"


@pytest.fixture(scope="module")
def history(spark, data_dir):
    model = Model(spark, str(data_dir / "sf0.01"))
    return model.sharing("stg_leads").sharing("stg_opportunities")


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(is_positive: pd.Series, score: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def override_staged_column(model, staged_table, column, condition, value):
    """Return the model with a staged column set to `value` in rows matching `condition`."""
    overrides = {column: f"if({condition}, {value}, {column})"}
    return model.using(**{staged_table: derive(model[staged_table], **overrides)})


def test_lead_scores(spark, history, target):
    scored = table(scores.lead_conversion_scores(spark, history, target))
    holdout = scored[scored.form_submission_date.notna()]
    assert len(scored) == history["stg_leads"].where(RECENT_FORM).count()
    assert area_under_roc(holdout.converted, holdout.score) >= 0.63
    assert holdout.score.mean() == pytest.approx(holdout.converted.mean(), abs=0.05)

    saved_model = load_model(Store(spark, target), scores.LEAD_MODEL)
    rescored_df = scores.with_score(
        scores.with_lead_features(history["stg_leads"].where(RECENT_FORM)), saved_model
    )
    assert sorted(table(rescored_df.select("score")).score) == pytest.approx(
        sorted(scored.score)
    )

    all_converted = override_staged_column(
        history, "stg_leads", "converted_opportunity_id", RECENT_FORM, "'O1'"
    )
    relabeled = table(scores.lead_conversion_scores(spark, all_converted))
    assert sorted(relabeled.score) == pytest.approx(sorted(scored.score), abs=1e-9)


def test_calibration_matches_hand_computed_values(spark):
    rows = [(0.2, False)] * 3 + [(0.2, True), (0.5, True), (1.0, True)]
    bands_df = scores.compute_calibration(
        make_df(spark, rows, "score DOUBLE, won BOOLEAN"), "won", bands=2
    )
    assert_same_rows(
        bands_df.collect(),
        [(0.0, 4, 1, 0.2, 0.25, 0.25, 0.5), (0.5, 2, 2, 0.75, 1.0, 1.0, 2.0)],
    )


def test_lead_scores_are_calibrated_on_holdout(spark, history):
    bands = table(scores.lead_score_calibration(spark, history, bands=10))
    holdout_df = history["stg_leads"].where("form_submission_date >= DATE '2024-01-01'")
    assert bands.scored.sum() == holdout_df.count()
    assert bands.z_score.abs().max() < 4


def test_calibration_evaluates_saved_model(spark, history, target):
    scored = table(scores.lead_conversion_scores(spark, history, target))
    band = scores.lead_score_calibration(
        spark, history, bands=1, trained_in=target
    ).first()
    assert band.predicted_rate == pytest.approx(
        scored.dropna(subset="form_submission_date").score.mean()
    )


def test_win_scores(spark, history):
    scored = table(scores.opportunity_win_scores(spark, history))
    closed = scored[scored.outcome != "open"]
    assert area_under_roc(closed.outcome == "won", closed.score) >= 0.66

    all_lost = override_staged_column(
        history, "stg_opportunities", "stage_name", RECENT_CLOSE, "'Closed Lost'"
    )
    relabeled = table(scores.opportunity_win_scores(spark, all_lost))
    assert sorted(relabeled.score) == pytest.approx(sorted(scored.score), abs=1e-9)


def test_sales_estimates(spark, history):
    estimates = table(restaurants.impute_predicted_sales(spark, history))
    holdout = estimates.dropna(subset="predicted_sales")
    log_sales = np.log(holdout.predicted_sales)
    log_mae = (np.log(holdout.estimated_sales) - log_sales).abs().mean()
    assert log_mae <= 0.8 * (log_sales - log_sales.median()).abs().mean()

    is_holdout = "form_submission_date >= DATE '2024-01-01'"
    inflated = override_staged_column(
        history, "stg_leads", "predicted_sales", is_holdout, "9 * predicted_sales"
    )
    relabeled = table(restaurants.impute_predicted_sales(spark, inflated))
    assert sorted(relabeled.estimated_sales) == pytest.approx(
        sorted(estimates.estimated_sales)
    )


def test_predicts_loss_reasons_from_notes(spark, history):
    predicted_df = notes.loss_reason_from_notes(spark, history)
    labeled = table(predicted_df).dropna(subset="known_group")
    assert (labeled.known_group == labeled.predicted_group).mean() >= 0.65

    uppercased = override_staged_column(
        history,
        "stg_opportunities",
        "closed_lost_notes_c",
        "true",
        "upper(closed_lost_notes_c)",
    )
    all_price = override_staged_column(
        uppercased, "stg_opportunities", "lost_reason_c", RECENT_CLOSE, "'Price'"
    )
    relabeled_df = notes.loss_reason_from_notes(spark, all_price)
    assert_same_rows(
        relabeled_df.drop("known_group").collect(),
        predicted_df.drop("known_group").collect(),
    )


def test_segments_are_compact_and_converged(spark, history):
    leads = table(restaurants.lead_segments(spark, history))
    features = np.log1p(leads.drop(columns=["lead_id", "segment"]))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(leads.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert (
        sq_distances[leads.index, leads.segment].sum()
        <= 0.36 * (features**2).to_numpy().sum()
    )
    assert (sq_distances.argmin(axis=1) == leads.segment).mean() >= 0.95


def test_forecast_is_accurate_without_lookahead_bias(spark, data_dir):
    deals_df = (
        Model(spark, str(data_dir / "sf0.1"))
        .sharing("fact_opportunity")
        .opportunities()
    )
    as_of = date(2024, 6, 30)
    forecast_df = forecast.forecast_wins(deals_df, as_of, 3)
    rows = table(forecast_df)
    assert (
        rows.forecast_wins - rows.actual_wins
    ).abs().sum() <= 0.22 * rows.actual_wins.sum()
    cutoff_forecast_df = forecast.forecast_wins(
        deals_df.where(f"close_date <= '{as_of}'"), as_of, 3
    )
    assert_same_rows(
        cutoff_forecast_df.drop("actual_wins").collect(),
        forecast_df.drop("actual_wins").collect(),
    )


def test_forecast_omits_seasonality_for_short_history(spark):
    close_dates = (
        [date(2024, 5, 9)] * 2 + [date(2024, 6, 30)] * 4 + [date(2024, 7, 1), None]
    )
    wins = [(None, "CLOSED WON", day) for day in close_dates] + [
        ("NEW", "CLOSED WON", date(2024, 7, 2))
    ]
    deals_df = make_df(
        spark, wins, "channel_group STRING, stage_name STRING, close_date DATE"
    )
    rows = forecast.forecast_wins(deals_df, date(2024, 6, 30), 2).collect()
    assert rows == [(date(2024, 7, 1), None, 1, 3.0), (date(2024, 8, 1), None, 0, 3.0)]


def test_suggests_rules_for_misspellings_synonyms_and_frequent_phrases(spark, tmp_path):
    sources = [
        "Gogle",
        "gogle #7",
        "Face book ad",
        "boca a boca",
        "朋友介绍",
        "Google",
        "Other",
        "Other",
        "Other",
        "Trade Show",
        "Trade Show #1",
        "at the trade show",
        "Skywriting",
        "#12",
        "",
        None,
    ]
    rows = [deal(f"O{n}", source=source) for n, source in enumerate(sources)]
    reasons = [
        "Far too expensiv",
        *["Other, see ticket"] * 3,
        *["Price, see ticket"] * 4,
    ]
    rows += [deal(f"R{n}", lost_reason_c=reason) for n, reason in enumerate(reasons)]
    suggestions_df = keywords.suggest_keyword_rules(
        spark, write_source(tmp_path, opportunities=rows)
    )
    assert_same_rows(
        suggestions_df.select(
            "rule_set", "keyword", "group_name", "evidence", "opportunities"
        ).collect(),
        [
            ("channel", "GOGLE", "SEARCH", "spelling", 2),
            ("channel", "FACE BOOK", "PAID_SOCIAL", "spelling", 1),
            ("channel", "BOCA A BOCA", "WOM", "synonym", 1),
            ("channel", "朋友介绍", "WOM", "synonym", 1),
            ("channel", "TRADE SHOW", "TRADE_SHOW", "frequent_phrase", 3),
            ("reason", "EXPENSIV", "PRICE", "synonym", 1),
        ],
    )


def test_adding_suggested_rule_to_rule_table_reclassifies_channels(spark, tmp_path):
    sources = [
        "Gogle",
        *(f"Saw it at the {place}" for place in ("fair", "bank", "mall")),
    ]
    source = write_source(
        tmp_path, opportunities=[deal(text, source=text) for text in sources]
    )
    (suggestion,) = keywords.suggest_keyword_rules(spark, source).collect()
    append_raw_rows(source, "keyword_rules", [rule(*suggestion[:5])])
    model = Model(spark, source).with_rule_table()
    assert dict(model["dim_channel"].collect())["GOGLE"] == "SEARCH"
    funnel_df = model["funnel_daily"].select("channel_group", "opp_created")
    assert dict(funnel_df.collect()) == {"SEARCH": 1, "OTHER": 3}


def test_new_group_requires_min_share_of_unmapped_deals(spark, tmp_path):
    sources = ["Trade Show"] * 27 + ["Rusty Spoon"] * 3
    rows = [deal(f"O{n}", source=text) for n, text in enumerate(sources)]
    source = write_source(tmp_path, opportunities=rows)
    suggestions_df = keywords.suggest_keyword_rules(spark, source, min_share=0.2)
    assert [row.keyword for row in suggestions_df.collect()] == ["TRADE SHOW"]


@pytest.fixture(scope="module")
def one_hot_source(tmp_path_factory):
    sources = ["Trade Show"] * 997 + ["Rusty Spoon"] * 3
    rows = [deal(f"O{n}", source=text) for n, text in enumerate(sources)]
    rows += [
        deal(f"R{n}", source="Google", lost_reason_c="Kitchen Fire") for n in range(3)
    ]
    return write_source(tmp_path_factory.mktemp("one_hot_source"), opportunities=rows)


def test_suggests_small_groups_despite_data_skew(spark, one_hot_source):
    suggestions = (
        keywords.suggest_keyword_rules(spark, one_hot_source)
        .orderBy("keyword")
        .collect()
    )
    assert [row.keyword for row in suggestions] == [
        "KITCHEN FIRE",
        "RUSTY SPOON",
        "TRADE SHOW",
    ]
    assert [row.share for row in suggestions] == pytest.approx([1, 0.003, 0.997])


def test_min_share_applies_per_rule_set(spark, one_hot_source):
    suggestions_df = keywords.suggest_keyword_rules(
        spark, one_hot_source, min_share=0.2
    )
    assert {row.keyword for row in suggestions_df.collect()} == {
        "KITCHEN FIRE",
        "TRADE SHOW",
    }


def test_phrase_extraction_scales_linearly_and_includes_full_text(spark):
    text = " ".join(map("".join, product("ABCDEFGHIJKLMN", repeat=3)))
    rows = keywords.extract_phrases(
        make_df(spark, [(text,)], "text_key STRING"), max_words=2
    ).collect()
    assert len(rows) == 2 * 14**3 and text in {row.phrase for row in rows}
    assert sum(len(value) for row in rows for value in row) < 25 * len(text)


PREDICTION_VALIDATORS = {
    scores.lead_conversion_scores: lambda row: 0 <= row.score <= 1,
    scores.opportunity_win_scores: lambda row: 0 <= row.score <= 1,
    restaurants.impute_predicted_sales: lambda row: 0 < row.estimated_sales < math.inf,
    restaurants.lead_segments: lambda row: 0 <= row.segment < 8,
    notes.loss_reason_from_notes: lambda row: row.predicted_group is not None,
    forecast.wins_forecast: lambda row: 0 <= row.forecast_wins < math.inf,
    keywords.suggest_keyword_rules: lambda row: row.keyword in row.example,
}


@pytest.fixture(scope="module")
def no_history(tmp_path_factory):
    """Return a source with outlier rows to score and almost no training data."""
    leads = [{"form_submission_date": "24-02-01", "predicted_sales": "1e300"}, {}]
    deals = [
        deal(
            "O1",
            "Closed Lost",
            source="Gogle",
            closed_lost_notes_c="",
            close_date="24-02-01",
        ),
        deal("O2", "Closed Won", close_date="01-01-01"),
    ]
    return write_source(
        tmp_path_factory.mktemp("no_history"), leads=leads, opportunities=deals
    )


@pytest.mark.parametrize("job", PREDICTION_VALIDATORS)
@pytest.mark.parametrize("tables", ["awkward", "no_history", "empty"])
def test_every_row_gets_a_valid_prediction(spark, request, job, tables):
    rows = job(spark, request.getfixturevalue(tables)).collect()
    assert all(map(PREDICTION_VALIDATORS[job], rows))
    assert bool(rows) == (tables != "empty")
