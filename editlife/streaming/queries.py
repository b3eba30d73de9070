"""Entry points for the streaming jobs. Each processes all available input in a data folder and returns its table.

Pass the ``root`` of a previous run to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from editlife.sources.folders import scratch_folder
from editlife.sources.tables import read_table, table_path
from editlife.streaming import activity, alerts, contributors, landing
from editlife.streaming.jobs import read_arriving_files, read_feed


def _read_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "revision_feed"))


def _resolve_root(spark: SparkSession, root: str | None) -> str:
    return root or scratch_folder(spark, "stream")


def stream_convert_page_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert incoming page files and return the outcome for each file."""
    files = read_arriving_files(spark, table_path(data_dir, "page_files"))
    return landing.PageFileConversion(spark, _resolve_root(spark, root)).catch_up(files)


def stream_land_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the feed and return revision counts and arrival delay statistics per edit day."""
    return landing.FeedLanding(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_contributor_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute contributor lifetime scores from the feed."""
    return contributors.LiveScores(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each contributor's edit sessions."""
    return contributors.EditSessions(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_page_heads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest revision of each article."""
    return activity.PageHeads(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count article edits, pages and contributors per hour."""
    return activity.HourlyActivity(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_busy_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the one-hour windows in which an article had several edits by multiple contributors."""
    return activity.BusyPages(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_quick_replacements(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return edits overwritten by another contributor within an hour."""
    return alerts.QuickReplacements(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_reverts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return edits that revert their parent revision."""
    return alerts.Reverts(spark, _resolve_root(spark, root)).catch_up(
        _read_revision_feed(spark, data_dir)
    )


def stream_watchlist_edits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return edits by contributors whom moderators had flagged as bad actors as of the edit time."""
    verdicts = read_table(spark, data_dir, "moderator_verdicts")
    return alerts.Watchlist(spark, _resolve_root(spark, root), verdicts).catch_up(
        _read_revision_feed(spark, data_dir)
    )
