"""Queries on the cleaned edit history of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.history import activity, contributors, pages, reliability
from editlife.plans.history.edits import read_history, write_clean_edits
from editlife.reporting import RunReport
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import scratch_folder


def clean_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated article edits with their position, lifetime and text, and return the stored rows."""
    table = VersionedTable(spark, scratch_folder(spark, "clean-edits"))
    return write_clean_edits(
        read_history(spark, data_dir, text=True), table, RunReport("clean edits")
    )


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contributor scores from the cleaned history, including the median edit lifetime."""
    return contributors.clean_scores(read_history(spark, data_dir))


def scores_until_other_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contributors by how long their edits last until a different contributor edits the page."""
    return contributors.run_scores(read_history(spark, data_dir))


def page_relative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contributors by the within-page lifetime rank of their edits."""
    return contributors.page_relative_scores(read_history(spark, data_dir))


def ip_range_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anonymous edits per IP range."""
    return contributors.ip_range_scores(read_history(spark, data_dir))


def year_end_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contributor's score as of the end of every past year."""
    return contributors.year_end_scores(read_history(spark, data_dir))


def page_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each article is overwritten."""
    return pages.page_stability(read_history(spark, data_dir))


def page_main_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top three contributors by the total display time of their revisions."""
    return pages.main_holders(read_history(spark, data_dir))


def articles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of all articles as of the start of each year and return the stored rows."""
    table = VersionedTable(spark, scratch_folder(spark, "snapshots"))
    return pages.write_snapshots(read_history(spark, data_dir, text=True), table)


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edit survival curves for registered and anonymous editors."""
    return activity.survival_curve(read_history(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edit volume, active contributors and mean edit lifetime by month."""
    return activity.monthly_activity(read_history(spark, data_dir))


def newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute newcomer retention, grouped by whether the first edit was quickly overwritten."""
    return activity.newcomer_retention(read_history(spark, data_dir))


def peak_edit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest minute of each contributor with at least five edits in one minute."""
    return activity.peak_edit_rates(read_history(spark, data_dir))


def short_lived_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive edits that were quickly overwritten by others."""
    return activity.short_lived_streaks(read_history(spark, data_dir))


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split-half reliability of contributor scores, bucketed by number of articles edited."""
    return reliability.score_reliability(read_history(spark, data_dir))
