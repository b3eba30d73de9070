"""Scoring queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.defaults import DUMP_TIME, EARLIER_DUMP_TIME
from editlife.plans.history.edits import read_history
from editlife.plans.scoring import (
    flags,
    incremental,
    lifetimes,
    publishing,
    scores,
    successors,
)
from editlife.plans.scoring.revisions import article_revisions
from editlife.reporting import RunReport
from editlife.sources.database import output_database
from editlife.sources.folders import scratch_folder
from editlife.sources.tables import read_histories, read_table, table_path


def score_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sum, mean and count of each contributor's article edit lifetimes, and return the table."""
    database = output_database(spark)
    publishing.publish_scores(spark, [table_path(data_dir, "page_histories")], database)
    return publishing.read_scores(database)


def export_working_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per article revision to the working database and return the table."""
    database = output_database(spark)
    publishing.export_revisions(
        spark, [table_path(data_dir, "page_histories")], database
    )
    return publishing.read_revisions(database)


def revision_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article revision with its replacement time and lifetime in seconds."""
    return scores.compute_revision_lifetimes(read_histories(spark, data_dir))


def successor_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article revision to its child revisions."""
    return lifetimes.join_parents_to_children(
        article_revisions(read_histories(spark, data_dir)), DUMP_TIME
    )


def scores_by_parent_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores using lifetimes derived from parent links."""
    return successors.parent_link_scores(read_history(spark, data_dir))


def successor_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits whose successor by timestamp differs from their successor by parent link."""
    return successors.find_successor_mismatches(
        read_history(spark, data_dir), RunReport("successors")
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, revisions and contributors that pass each stage of a scoring run."""
    return scores.compute_stage_counts(read_histories(spark, data_dir))


def scores_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores per namespace, including non-article namespaces."""
    return scores.compute_namespace_scores(
        read_histories(spark, data_dir), read_table(spark, data_dir, "site_namespaces")
    )


def low_persistence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return moderation flags for contributors with at least five edits and a bottom-decile mean lifetime."""
    database = output_database(spark)
    publishing.publish_flags(
        scores.contributor_scores(read_histories(spark, data_dir)), database
    )
    return database.read(publishing.FLAG_TABLE, split_on="score_count")


def flagged_edit_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged contributor's five shortest-lived edits and who replaced them."""
    history = read_history(spark, data_dir)
    return flags.find_shortest_replaced_edits(
        history.edits,
        flags.flag_low_persistence(scores.contributor_scores(history.pages)),
    )


def incremental_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revision feed to the history in monthly batches and return the resulting scores."""
    running_scores = incremental.RunningScores(
        spark, scratch_folder(spark, "running-scores")
    )
    incremental.apply_feed_by_month(
        running_scores,
        read_history(spark, data_dir),
        read_table(spark, data_dir, "revision_feed"),
    )
    return running_scores.scores()


def score_change_between_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's score change between the earlier dump and the current one."""
    history = read_history(spark, data_dir)
    table = incremental.DumpScoreTable(spark, scratch_folder(spark, "dump-scores"))
    table.advance(history, EARLIER_DUMP_TIME)
    return table.advance(history, DUMP_TIME)
