"""Model queries over a data folder. Fitted models are saved to ``model_folder``, which defaults to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.history.edits import read_history
from editlife.plans.models import bad_actors, effects, outlook, segments, typical
from editlife.reporting import RunReport
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import scratch_folder
from editlife.sources.tables import read_table


def bad_actor_classifier(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each contributor's risk of being a bad actor with a classifier trained on moderator verdicts."""
    verdicts = read_table(spark, data_dir, "moderator_verdicts")
    folder = model_folder or scratch_folder(spark, "model")
    return bad_actors.predict_bad_actor_risks(
        read_history(spark, data_dir), verdicts, folder, RunReport("bad actors")
    )


def short_life_classifier(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """For each edit since 2018, predict the probability that another contributor overwrites it within an hour."""
    folder = model_folder or scratch_folder(spark, "model")
    return outlook.short_life_risks(
        read_history(spark, data_dir, text=True), folder, RunReport("short lives")
    )


def lifetime_regression(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict the median lifetime of each edit since 2018."""
    folder = model_folder or scratch_folder(spark, "model")
    return outlook.predicted_lives(
        read_history(spark, data_dir, text=True), folder, RunReport("lifetimes")
    )


def contributor_segments(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Cluster active contributors into five behavioural segments."""
    centroid_table = VersionedTable(
        spark, model_folder or scratch_folder(spark, "centres")
    )
    return segments.contributor_segments(
        read_history(spark, data_dir), centroid_table, RunReport("segments")
    )


def page_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contributor's effect on edit lifetime, controlling for the pages they edit."""
    return effects.page_adjusted_effects(read_history(spark, data_dir))


def typical_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contributor's typical edit lifetime and its uncertainty, adjusting for small samples."""
    return typical.typical_lives(read_history(spark, data_dir))
