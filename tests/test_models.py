"""Tests for model accuracy on held-out data, data leakage, and agreement with closed-form solutions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from editlife.plans.history.edits import EditHistory, read_history
from editlife.plans.models import bad_actors, outlook, queries, segments
from editlife.plans.models.fitting import (
    fit_classifier,
    make_column_transformer,
    load_model,
    require_finite,
    save_model,
    with_risk,
)
from editlife.reporting import RunReport
from editlife.sources.commits import VersionedTable
from editlife.sources.tables import read_table
from tests.comparing import assert_same_rows, fetch_statement_rows


def area_under_roc(labels, risks):
    positives = risks[labels].to_numpy()
    negatives = risks[~labels].to_numpy()
    return (
        (positives[:, None] > negatives) + 0.5 * (positives[:, None] == negatives)
    ).mean()


def test_bad_actor_classifier_uses_only_training_labels(spark, small_data, tmp_path):
    history = read_history(spark, small_data)
    report = RunReport("test")
    verdicts = read_table(spark, small_data, "moderator_verdicts")
    risks = bad_actors.predict_bad_actor_risks(
        history, verdicts, str(tmp_path), report
    ).toPandas()
    assert set(risks.contributor) == {
        row["contributor"] for row in fetch_statement_rows(small_data, "clean_edits")
    } - {None}
    assert (
        risks.risk.between(0, 1).all()
        and (risks.label.isna() == (risks.split == "unlabelled")).all()
    )
    held_out = risks[risks.split == "test"]
    auc = area_under_roc(held_out.label.astype(bool), held_out.risk)
    assert auc >= 0.75 and report.figures["area under ROC"] == pytest.approx(
        auc, abs=0.01
    )

    expected = risks[["contributor", "risk"]].itertuples(index=False)
    saved_model_risks = with_risk(
        load_model(spark, str(tmp_path)), bad_actors.build_contributor_features(history)
    )
    assert_same_rows(saved_model_risks.select("contributor", "risk"), expected)

    in_test_period = F.unix_seconds("decided_at") >= bad_actors.TEST_START_EPOCH
    flipped_verdicts = verdicts.withColumn("is_bad", F.col("is_bad") != in_test_period)
    retrained_risks = dict(
        bad_actors.predict_bad_actor_risks(
            history, flipped_verdicts, str(tmp_path), report
        )
        .select("contributor", "risk")
        .collect()
    )
    assert retrained_risks == pytest.approx(
        dict(zip(risks.contributor, risks.risk)), abs=1e-7
    )


def test_labels_use_latest_non_null_verdict(spark):
    # The verdicts are synthetic test data.
    verdicts = spark.createDataFrame(
        [
            (1, "a", 5, True),
            (2, "a", 5, False),
            (3, "a", 20, None),
            (4, "b", 10, True),
            (5, "b", 9, False),
            (6, "c", 1, None),
        ],
        "verdict_id long, contributor string, decided_at long, is_bad boolean",
    ).withColumn("decided_at", F.timestamp_seconds("decided_at"))
    assert_same_rows(
        bad_actors.build_labels(verdicts, test_from=10),
        [("a", False, "train"), ("b", True, "test")],
    )


def test_features_do_not_leak_future_edits(hot_spark, odd_data):
    full_history = read_history(hot_spark, odd_data, text=True)
    cutoff_epoch = 1500000090

    def build_features(history):
        return (
            outlook.build_edit_features(history)
            .where(F.col("start_epoch") <= cutoff_epoch)
            .drop("life", "is_live", "is_short")
        )

    assert_same_rows(
        build_features(EditHistory(full_history.pages, cutoff_epoch)),
        build_features(full_history).collect(),
    )


def test_short_life_classifier_predicts_held_out_edits(spark, small_data, tmp_path):
    risks = queries.short_life_classifier(spark, small_data, str(tmp_path)).toPandas()
    held_out = [
        row
        for row in fetch_statement_rows(small_data, "clean_edits")
        if 1514764800 <= row["start_epoch"] <= 1602528423 - 3600
    ]
    assert dict(zip(risks.revision_id, risks.is_short)) == {
        row["revision_id"]: row["is_short"] for row in held_out
    }
    assert (
        risks.risk.between(0, 1).all()
        and area_under_roc(risks.is_short, risks.risk) >= 0.7
    )
    assert load_model(spark, str(tmp_path)).stages


def test_lifetime_regression_predicts_held_out_edits(spark, small_data, tmp_path):
    report = RunReport("test")
    predictions = outlook.predicted_lives(
        read_history(spark, small_data, text=True), str(tmp_path), report
    ).toPandas()
    held_out = [
        row
        for row in fetch_statement_rows(small_data, "clean_edits")
        if row["start_epoch"] >= 1514764800
    ]
    assert dict(zip(predictions.revision_id, predictions.life)) == {
        row["revision_id"]: row["life"] for row in held_out
    }
    assert (
        np.isfinite(predictions.predicted_life).all()
        and (predictions.predicted_life >= 0).all()
    )
    correlation = (
        predictions[~predictions.is_live][["life", "predicted_life"]]
        .rank()
        .corr()
        .iloc[0, 1]
    )
    assert correlation >= 0.2 and report.figures[
        "Spearman correlation"
    ] == pytest.approx(correlation)


def test_clusters_explain_most_variance(spark, small_data, tmp_path):
    actual = (
        queries.contributor_segments(spark, small_data, str(tmp_path))
        .toPandas()
        .set_index("contributor")
        .sort_index()
    )
    edits = pd.DataFrame(fetch_statement_rows(small_data, "clean_edits")).assign(
        quick=lambda df: ~df.is_live & (df.life < 3600)
    )
    contributor_stats = (
        edits.groupby("contributor")
        .agg(edits=("life", "size"), life=("life", "mean"), quick=("quick", "mean"))
        .query("edits >= 5")
    )
    assert list(actual.index) == list(contributor_stats.index)
    assert np.allclose(
        actual[segments.FEATURE_COLUMNS],
        np.column_stack(
            [
                np.log(contributor_stats.edits),
                np.log1p(contributor_stats.life),
                contributor_stats.quick,
            ]
        ),
    )

    scaled = (
        actual[segments.FEATURE_COLUMNS] - actual[segments.FEATURE_COLUMNS].mean()
    ) / actual[segments.FEATURE_COLUMNS].std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(actual.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(actual.segment) == set(range(5))
        and within_cluster_sse <= 0.3 * (scaled**2).to_numpy().sum()
    )
    centroids = spark.read.parquet(VersionedTable(spark, str(tmp_path)).current())
    assert (
        dict(centroids.select("segment", "contributors").collect())
        == actual.segment.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    "session, data", [("hot_spark", "odd_data"), ("spark", "small_data")]
)
def test_effects_match_closed_form_ridge_within_one_percent(request, session, data):
    spark = request.getfixturevalue(session)
    data = request.getfixturevalue(data)
    edits = (
        pd.DataFrame(fetch_statement_rows(data, "clean_edits"))
        .dropna(subset="contributor")
        .query("not is_live")
    )
    contributor_dummies = pd.get_dummies(edits.contributor, dtype=float)
    design_matrix = np.hstack(
        [contributor_dummies, pd.get_dummies(edits.page_id, dtype=float)]
    )
    target = np.log1p(edits.life) - np.log1p(edits.life).mean()
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ target,
    )

    actual = queries.page_adjusted_effects(spark, data).collect()
    assert {
        row.contributor: row.edits for row in actual
    } == contributor_dummies.sum().to_dict()
    assert {row.contributor: row.life_factor for row in actual} == pytest.approx(
        dict(zip(contributor_dummies.columns, np.exp(coefficients))), rel=0.01
    )


@pytest.mark.parametrize(
    "name",
    [
        "bad_actor_classifier",
        "short_life_classifier",
        "lifetime_regression",
        "contributor_segments",
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, odd_data, name):
    predictions = getattr(queries, name)(spark, odd_data).toPandas().iloc[:, -1]
    assert len(predictions) and np.isfinite(predictions).all()


def test_lifetime_regression_meets_higher_threshold_on_larger_dataset(
    spark, small_data, tmp_path
):
    report = RunReport("test")
    history = read_history(spark, small_data.replace("sf0.01", "sf0.1"), text=True)
    outlook.predicted_lives(history, str(tmp_path), report)
    assert (
        report.figures["rows"] >= 10_000
        and report.figures["Spearman correlation"] >= 0.25
    )


@pytest.mark.parametrize(
    "labels, risk",
    [([], 0.5), ([True] * 3, 0.8), ([True, False, False, False] * 2, 0.25)],
)
def test_classifier_fits_only_on_given_training_rows(spark, tmp_path, labels, risk):
    train_df = spark.createDataFrame(
        [(float(i // 4), label) for i, label in enumerate(labels)],
        "x double, label boolean",
    )
    save_model(spark, fit_classifier(train_df, ["x"], "label"), str(tmp_path))
    test_df = spark.createDataFrame([(0.0,)], "x double")
    assert with_risk(
        load_model(spark, str(tmp_path)), test_df
    ).first().risk == pytest.approx(risk)


@pytest.mark.parametrize("value", ["nan", "inf"])
def test_non_finite_model_values_raise(spark, value):
    with pytest.raises(ArithmeticError):
        require_finite(1.0, float(value))
    with pytest.raises(Exception, match="not finite"):
        outlook.with_predicted_life(
            make_column_transformer("median", f"double('{value}')"), spark.range(1)
        ).collect()
    assert (
        outlook.with_predicted_life(
            make_column_transformer("median", "1e6D"), spark.range(1)
        )
        .first()
        .predicted_life
        > 3e13
    )
