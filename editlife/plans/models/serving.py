"""Batch inference: apply saved models to a newer history without retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.plans.history.edits import EditHistory
from editlife.plans.models.bad_actors import build_contributor_features
from editlife.plans.models.fitting import load_model, with_risk
from editlife.plans.models.outlook import build_edit_features, with_predicted_life
from editlife.plans.scoring.revisions import REVISION_KEY


def contributor_risks(history: EditHistory, model_folder: str) -> DataFrame:
    """Predict each named contributor's ``risk`` of being a bad actor."""
    model = load_model(history.pages.sparkSession, model_folder)
    return with_risk(model, build_contributor_features(history)).select(
        "contributor", "risk"
    )


def live_edit_risks(history: EditHistory, model_folder: str) -> DataFrame:
    """For each article's live edit, predict its ``risk`` at save time of being overwritten within an hour."""
    model = load_model(history.pages.sparkSession, model_folder)
    return with_risk(model, _build_live_edit_features(history)).select(
        *REVISION_KEY, "start_epoch", "risk"
    )


def live_edit_lives(history: EditHistory, model_folder: str) -> DataFrame:
    """For each article's live edit, return its ``life`` so far and its total ``predicted_life``."""
    model = load_model(history.pages.sparkSession, model_folder)
    return with_predicted_life(model, _build_live_edit_features(history)).select(
        *REVISION_KEY, "life", "predicted_life"
    )


def _build_live_edit_features(history: EditHistory) -> DataFrame:
    return build_edit_features(history).filter(F.col("is_live"))
