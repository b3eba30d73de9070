"""Flatten nested pages or the live feed into one row per revision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import ARTICLE_NAMESPACE
from editlife.functions.contributors import contributor_name, is_registered
from editlife.functions.epochs import epoch_seconds
from editlife.operators.groups import Groups

REVISION_KEY = ["page_id", "revision_id"]

_REVISION_FIELDS = ["id", "parentid", "timestamp", "contributor"]

# For skew detection, this many bytes of text count as one additional row.
_BYTES_PER_ROW = 4096


def filter_articles(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("ns") == ARTICLE_NAMESPACE)


def explode_revisions(pages: DataFrame, text: bool = False) -> DataFrame:
    """Explode pages into ``page_id``, ``ns``, ``title`` and a ``revision`` struct, dropping pages with no revisions.

    Zipping only the required fields lets Spark prune the text from the scan, even if the read schema includes it.
    """
    history = (
        F.col("revision")
        if text
        else F.arrays_zip(
            *(F.col("revision")[name].alias(name) for name in _REVISION_FIELDS)
        )
    )
    return pages.select(
        F.col("id").alias("page_id"),
        "ns",
        "title",
        F.explode(history).alias("revision"),
    )


def flatten(pages: DataFrame, text: bool = False) -> DataFrame:
    """Return one row per revision, including duplicates, with its contributor name and start time in epoch seconds."""
    revision = F.col("revision")
    return explode_revisions(pages, text).select(
        "page_id",
        "ns",
        "title",
        revision["id"].alias("revision_id"),
        revision["parentid"].alias("parent_id"),
        contributor_name(revision["contributor"]).alias("contributor"),
        is_registered(revision["contributor"]).alias("is_registered"),
        epoch_seconds(revision["timestamp"]).alias("start_epoch"),
        *([revision["text"].alias("text")] if text else []),
    )


def article_revisions(pages: DataFrame, text: bool = False) -> DataFrame:
    return flatten(filter_articles(pages), text).drop("ns")


def select_revision_keys(pages: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``revision_id`` of every stored revision, including duplicates."""
    return pages.select(
        F.col("id").alias("page_id"), F.explode("revision.id").alias("revision_id")
    )


def select_feed_edits(feed: DataFrame) -> DataFrame:
    """Return the feed's timestamped article revisions in the ``flatten`` format.

    Duplicate deliveries are retained. Supports streaming DataFrames.
    """
    return (
        filter_articles(feed)
        .filter(F.col("edited_at").isNotNull())
        .withColumns(
            {
                "is_registered": is_registered(F.col("contributor")),
                "contributor": contributor_name(F.col("contributor")),
                "start_epoch": epoch_seconds(F.col("edited_at")),
            }
        )
    )


def measure_histories(pages: DataFrame, *keys: str) -> Groups:
    """Detect skewed pages by revision count. The revision id is the only nested field read."""
    revision_ids = pages.select(
        F.col("id").alias("page_id"), "ns", F.explode("revision.id")
    )
    return Groups.measure(revision_ids, *(keys or ["page_id"]))


def measure_texts(pages: DataFrame) -> Groups:
    """Detect skewed pages for jobs that shuffle text, where a few very large revisions can also cause skew."""
    texts = pages.select(
        F.col("id").alias("page_id"), F.explode("revision.text").alias("text")
    )
    return Groups.measure(
        texts,
        "page_id",
        weight=1 + F.coalesce(F.octet_length("text"), F.lit(0)) / _BYTES_PER_ROW,
    )
