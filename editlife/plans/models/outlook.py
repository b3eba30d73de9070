"""Predict an edit's lifetime and its risk of being short-lived from features available when it is saved."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.defaults import QUICK_SECONDS
from editlife.functions.epochs import DAY
from editlife.operators.groups import scan
from editlife.operators.running import (
    previous_non_null,
    running_min,
    lag_value,
    running_sum,
)
from editlife.plans.history.edits import EditHistory, PageTimelines
from editlife.plans.models.fitting import (
    fit,
    fit_classifier,
    make_column_transformer,
    compute_rank_correlation,
    evaluate_classifier,
    require_finite,
    save_model,
    with_risk,
)
from editlife.plans.scoring.revisions import REVISION_KEY
from editlife.reporting import RunReport
from editlife.sources.folders import materialize

# Train/test cutoff: models are trained on the history known before 2018-01-01 00:00 UTC and evaluated on later edits.
TRAIN_END_EPOCH = 1514764800

_OUTCOME_COLUMNS = [*REVISION_KEY, "start_epoch", "life", "is_live", "is_short"]

# Priors for smoothing means over few edits, each weighted as two pseudo-observations.
_TYPICAL_LOG_LIFE = 11.0
_TYPICAL_SHORT_SHARE = 0.2
_PRIOR_EDITS = 2

# Survival times are in years: the optimiser starts from a lifetime of one unit and diverges if the unit is a second.
_YEAR = 365 * DAY


def build_edit_features(history: EditHistory) -> DataFrame:
    """Return each edit's outcome columns and point-in-time features, which use no data from after the edit."""
    page_features = history.with_features(chars=F.length).per_page(_build_page_features)
    return _with_contributor_history(page_features).drop("contributor", "end_epoch")


def _build_page_features(pages: PageTimelines) -> DataFrame:
    edits = pages.placed(
        first_start=running_min("start_epoch"),
        previous_start=lag_value("start_epoch"),
        previous_contributor=lag_value("contributor"),
        previous_chars=previous_non_null("chars"),
    )
    gap = F.col("start_epoch") - F.col("previous_start")
    with_log_gaps = pages.along(
        edits, log_gaps=running_sum(_to_hundredths(F.log1p(gap)))
    )
    log_growth = F.log1p("chars") - F.log1p("previous_chars")
    log_seconds_per_edit = F.log1p(
        (F.col("start_epoch") - F.col("first_start")) / F.col("position")
    )
    features = {
        "registered": F.col("is_registered"),
        "is_first": gap.isNull(),
        "follows_self": F.col("contributor") == F.col("previous_contributor"),
        "follows_other_quickly": (gap < QUICK_SECONDS)
        & (F.col("contributor") != F.col("previous_contributor")),
        "log_gap": F.log1p(gap),
        "log_position": F.log("position"),
        "page_log_life": _smoothed_mean(
            F.col("log_gaps") / 100, F.col("position") - 1, _TYPICAL_LOG_LIFE
        ),
        "page_log_pace": log_seconds_per_edit,
        "shrinkage": F.least(F.greatest(-log_growth, F.lit(0)), F.lit(2)),
        "growth": F.least(F.greatest(log_growth, F.lit(0)), F.lit(2)),
    }
    feature_cols = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    )
    return with_log_gaps.select(
        *_OUTCOME_COLUMNS, "contributor", "end_epoch", *feature_cols
    )


def _with_contributor_history(edits: DataFrame) -> DataFrame:
    """Add features from the contributor's past outcomes, counting each edit from the second after it was replaced."""
    is_outcome = F.col("is_outcome")
    events = edits.withColumn("is_outcome", F.explode(F.lit([False, True]))).filter(
        ~is_outcome | ~F.col("is_live")
    )
    events = events.withColumn(
        "at", F.when(is_outcome, F.col("end_epoch")).otherwise(F.col("start_epoch"))
    )
    running_totals = scan(
        events,
        ["contributor"],
        ["at", "is_outcome"],
        outcomes=running_sum(is_outcome.cast("long")),
        short_outcomes=running_sum((is_outcome & F.col("is_short")).cast("long")),
        log_lives=running_sum(F.when(is_outcome, _to_hundredths(F.log1p("life")))),
    )
    return running_totals.filter(~is_outcome).select(
        *edits.columns,
        F.log1p("outcomes").alias("log_experience"),
        _smoothed_mean(
            F.col("short_outcomes"), F.col("outcomes"), _TYPICAL_SHORT_SHARE
        ).alias("own_short_share"),
        _smoothed_mean(
            F.col("log_lives") / 100, F.col("outcomes"), _TYPICAL_LOG_LIFE
        ).alias("own_log_life"),
    )


def _to_hundredths(value: Column) -> Column:
    """Convert to integer hundredths so that sums are order-independent and features do not vary with partitioning."""
    return F.floor(value * 100)


def _smoothed_mean(total: Column, count: Column, prior_mean: float) -> Column:
    return (F.coalesce(total, F.lit(0)) + _PRIOR_EDITS * prior_mean) / (
        count + _PRIOR_EDITS
    )


def _feature_names(edits: DataFrame) -> list[str]:
    return [name for name in edits.columns if name not in _OUTCOME_COLUMNS]


def short_life_risks(
    history: EditHistory,
    model_folder: str,
    report: RunReport,
    trained_until: int = TRAIN_END_EPOCH,
) -> DataFrame:
    """Predict the probability of an overwrite by someone else within an hour, for test edits with a known outcome."""
    edits = materialize(build_edit_features(history))
    start = F.col("start_epoch")
    with report.stage("fit"):
        model = fit_classifier(
            edits.filter(start < trained_until - QUICK_SECONDS),
            _feature_names(edits),
            "is_short",
        )
        save_model(edits.sparkSession, model, model_folder)
    test_df = edits.filter(
        start.between(trained_until, history.dump_time - QUICK_SECONDS)
    )
    predictions = with_risk(model, test_df).select(*REVISION_KEY, "is_short", "risk")
    report.record(evaluate_classifier(predictions, "is_short"))
    return predictions


def predicted_lives(
    history: EditHistory,
    model_folder: str,
    report: RunReport,
    trained_until: int = TRAIN_END_EPOCH,
) -> DataFrame:
    """Predict the median lifetime of each edit in the test period using Weibull survival regression.

    Training edits that were still live at the cutoff are right-censored.
    """
    edits = materialize(build_edit_features(history))
    start = F.col("start_epoch")
    train_df = edits.filter(start < trained_until).withColumns(
        {
            "observed": (F.least("life", trained_until - start) + 1) / _YEAR,
            "has_ended": ~F.col("is_live") & (start + F.col("life") < trained_until),
        }
    )
    with report.stage("fit"):
        model = _fit_median_years(train_df, _feature_names(edits))
        save_model(edits.sparkSession, model, model_folder)
    predictions = with_predicted_life(
        model, edits.filter(start >= trained_until)
    ).select(*REVISION_KEY, "life", "is_live", "predicted_life")
    report.record(
        compute_rank_correlation(
            predictions.filter(~F.col("is_live")), "life", "predicted_life"
        )
    )
    return predictions


def _fit_median_years(train_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit a Weibull model that predicts the median lifetime in years.

    Fitting requires at least two distinct uncensored lifetimes. Otherwise, fall back to the mean observed duration.
    """
    event_time = F.when(F.col("has_ended"), F.col("observed"))
    can_fit, mean = train_df.agg(
        F.min(event_time) < F.max(event_time), F.avg("observed")
    ).first()
    if not can_fit:
        return PipelineModel([make_column_transformer("median", f"{mean or 0.0!r}D")])
    regression = AFTSurvivalRegression(
        labelCol="observed", censorCol="has_ended", tol=1e-4
    )
    assembler, weibull = fit(
        regression, train_df, feature_cols, ["observed", "has_ended"]
    ).stages
    require_finite(weibull.scale, weibull.intercept, *weibull.coefficients)
    return PipelineModel(
        [
            assembler,
            weibull,
            make_column_transformer(
                "median", f"prediction * {math.log(2) ** weibull.scale!r}D"
            ),
        ]
    )


def with_predicted_life(model: PipelineModel, edits: DataFrame) -> DataFrame:
    """Apply a model from ``predicted_lives`` to ``build_edit_features`` output, failing on non-finite predictions."""
    median = F.col("median") * _YEAR - 1
    finite = F.when(median < math.inf, median).otherwise(
        F.raise_error("the model predicts a life that is not finite")
    )
    return model.transform(edits).select(
        *edits.columns, F.greatest(finite, F.lit(0.0)).alias("predicted_life")
    )
