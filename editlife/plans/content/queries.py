"""Content queries over the edit history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.content import authorship, removals, reverts, wording
from editlife.plans.history.edits import read_history


def identity_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits that restore an article's earlier text, with the number of edits each one undoes."""
    return reverts.identity_reverts(read_history(spark, data_dir, text=True))


def revert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each contributor's edits are reverted by others."""
    return reverts.revert_rates(read_history(spark, data_dir, text=True))


def restored_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores that credit each restored version to its original author."""
    return reverts.version_scores(read_history(spark, data_dir, text=True))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of contributors who repeatedly revert each other on an article."""
    return reverts.edit_wars(read_history(spark, data_dir, text=True))


def mass_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits that remove most or all of an article's text, with the time to repair."""
    return removals.mass_removals(read_history(spark, data_dir, text=True))


def word_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words added and removed by each edit."""
    return wording.word_changes(read_history(spark, data_dir, text=True))


def word_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long the words introduced by each contributor persist in the articles."""
    return wording.word_persistence(read_history(spark, data_dir, text=True))


def link_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web hosts whose links were added to three or more articles."""
    return wording.link_spread(read_history(spark, data_dir, text=True))


def text_authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages of every current article, each with its original author."""
    return authorship.passage_authors(read_history(spark, data_dir, text=True))


def authorship_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and mean age of the current text written by each contributor."""
    history = read_history(spark, data_dir, text=True)
    return authorship.aggregate_author_totals(
        authorship.passage_authors(history), history.dump_time
    )
