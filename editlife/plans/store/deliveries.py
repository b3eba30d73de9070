"""Detect missing revisions and page moves from the revision feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.contributors import contributor_name
from editlife.functions.epochs import epoch_seconds
from editlife.operators.groups import Groups
from editlife.operators.running import lag_value
from editlife.plans.scoring.revisions import REVISION_KEY, select_revision_keys


def find_missing_parents(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Return revisions to backfill: parents referenced by the feed but missing from both the feed and the store."""
    referenced_parents = (
        feed.dropna(subset="parent_id")
        .groupBy("page_id", F.col("parent_id").alias("revision_id"))
        .agg(
            F.count_distinct("revision_id").alias("children"),
            epoch_seconds(F.min("published_at")).alias("noticed_epoch"),
        )
    )
    existing_keys = (
        feed.select(*REVISION_KEY).union(select_revision_keys(pages)).distinct()
    )
    return referenced_parents.join(existing_keys, REVISION_KEY, "anti")


def find_page_moves(feed: DataFrame) -> DataFrame:
    """Return the first revision after each change of a page's namespace or title, ignoring rows where either is null.

    Rows are ordered by publication time, because an imported revision has an old edit timestamp but carries the
    title that the page had at delivery.
    """
    revisions = feed.dropna(subset=["ns", "title"]).select(
        *REVISION_KEY,
        contributor_name(F.col("contributor")).alias("contributor"),
        epoch_seconds(F.col("edited_at")).alias("start_epoch"),
        F.col("ns").alias("new_ns"),
        F.col("title").alias("new_title"),
        "published_at",
    )
    # No deduplication is needed: a duplicate delivery sorts next to the original and has the same values.
    with_previous = (
        Groups.measure(revisions, "page_id")
        .scan(
            revisions,
            ["published_at", "revision_id"],
            old_ns=lag_value("new_ns"),
            old_title=lag_value("new_title"),
        )
        .drop("published_at")
    )
    return with_previous.filter(
        (F.col("old_ns") != F.col("new_ns"))
        | (F.col("old_title") != F.col("new_title"))
    )
