"""Train a bad actor classifier on contributors' edit histories, using moderator verdicts as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.defaults import QUICK_SECONDS
from editlife.functions.aggregates import count_where
from editlife.functions.epochs import DAY, epoch_seconds
from editlife.plans.history.edits import EditHistory
from editlife.plans.models.fitting import (
    fit_classifier,
    evaluate_classifier,
    save_model,
    with_risk,
)
from editlife.plans.moderation.verdicts import get_final_verdicts
from editlife.reporting import RunReport
from editlife.sources.folders import materialize

# Verdicts from 2021-02-01 00:00 UTC onward are held out to test the model on decisions made after the training period.
TEST_START_EPOCH = 1612137600


def build_contributor_features(history: EditHistory) -> DataFrame:
    """Build one row of features per named contributor."""
    edit_count, lifetime = F.count("*"), F.col("life")

    def smoothed_rate(condition: Column) -> Column:
        """Return the share of matching edits, smoothed towards a prior of 0.25 so a single edit cannot dominate."""
        return (count_where(condition) + 0.5) / (edit_count + 2)

    return history.named_edits.groupBy("contributor").agg(
        F.log(edit_count).alias("log_edits"),
        F.max(F.col("is_registered").cast("double")).alias("registered"),
        smoothed_rate(F.col("is_short")).alias("short_share"),
        smoothed_rate(
            F.col("is_replaced_by_other") & (lifetime < QUICK_SECONDS / 6)
        ).alias("very_short_share"),
        smoothed_rate(F.col("is_replaced_by_other") & (lifetime < DAY)).alias(
            "same_day_share"
        ),
        smoothed_rate(F.col("is_live")).alias("live_share"),
        F.avg(F.log1p(lifetime)).alias("mean_log_life"),
    )


def build_labels(verdicts: DataFrame, test_from: int = TEST_START_EPOCH) -> DataFrame:
    """Derive each contributor's ``label`` from their latest decided verdict, and the train/test ``split`` by date."""
    split = F.when(epoch_seconds(F.col("decided_at")) < test_from, "train").otherwise(
        "test"
    )
    return get_final_verdicts(verdicts).select(
        "contributor", F.col("is_bad").alias("label"), split.alias("split")
    )


def predict_bad_actor_risks(
    history: EditHistory,
    verdicts: DataFrame,
    model_folder: str,
    report: RunReport,
    test_from: int = TEST_START_EPOCH,
) -> DataFrame:
    """Train on the earlier verdicts, save the model, evaluate it on the later ones and score all named contributors."""
    features = build_contributor_features(history)
    dataset = materialize(
        features.join(build_labels(verdicts, test_from), "contributor", "left").fillna(
            "unlabelled", ["split"]
        )
    )
    with report.stage("fit"):
        model = fit_classifier(
            dataset.filter(F.col("split") == "train"), features.columns[1:], "label"
        )
        save_model(dataset.sparkSession, model, model_folder)
    predictions = with_risk(model, dataset).select(
        "contributor", "label", "split", "risk"
    )
    report.record(
        evaluate_classifier(predictions.filter(F.col("split") == "test"), "label")
    )
    return predictions
