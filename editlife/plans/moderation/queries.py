"""Moderation queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.history.edits import read_history
from editlife.plans.moderation import names, patrol, rollback, rules, verdicts
from editlife.plans.scoring.scores import contributor_scores
from editlife.sources.database import output_database
from editlife.sources.tables import read_histories, read_table


def verdicts_by_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of bad actors among contributors with a verdict, per decile of mean lifetime."""
    scores = contributor_scores(read_histories(spark, data_dir))
    return verdicts.summarize_verdicts_by_persistence(
        scores, read_table(spark, data_dir, "moderator_verdicts")
    )


def editing_around_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bad actor's edits in the two weeks before and after their first bad-actor verdict."""
    feed = read_table(spark, data_dir, "revision_feed")
    return verdicts.count_edits_around_verdicts(
        feed, read_table(spark, data_dir, "moderator_verdicts")
    )


def revert_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contributors who reverted others on one article more than three times within a day."""
    return rules.revert_limit_breaches(read_history(spark, data_dir, text=True))


def revert_delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long reverted edits stayed live, by the hour of day they were saved."""
    return patrol.revert_delays_by_hour(read_history(spark, data_dir, text=True))


def confusable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose name differs from an earlier one only in case or Unicode form."""
    return names.confusable_names(read_history(spark, data_dir))


def rollback_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revision to restore for each article last edited by a bad actor, and return the table."""
    feed = read_table(spark, data_dir, "revision_feed")
    moderator_verdicts = read_table(spark, data_dir, "moderator_verdicts")
    database = output_database(spark)
    rollback.publish_rollback_plan(
        read_history(spark, data_dir, text=True), feed, moderator_verdicts, database
    )
    return database.read(rollback.ROLLBACK_TABLE, split_on="page_id")
