"""Metrics on the words and links that edits add, and how long they persist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where
from editlife.functions.text import linked_hosts, word_difference, words
from editlife.operators.running import (
    group_sum,
    previous_non_null,
    lag_value,
    running_count,
)
from editlife.plans.history.edits import EditHistory, PageTimelines
from editlife.plans.scoring.revisions import REVISION_KEY


def get_edits_with_text(history: EditHistory) -> DataFrame:
    """Return edits with non-null ``text``, co-located and ordered per page. ``is_current`` flags each page's latest."""
    has_text = F.col("text").isNotNull()
    text_counts = {
        "known_so_far": running_count(has_text),
        "known": group_sum(has_text.cast("long")),
    }
    edits = history.with_texts().per_page(lambda pages: pages.placed(**text_counts))
    return edits.filter(has_text).withColumn(
        "is_current", F.col("known_so_far") == F.col("known")
    )


def word_changes(history: EditHistory) -> DataFrame:
    """Count each edit's total words, and the words added and removed relative to the previous known text."""

    def with_previous_text(pages: PageTimelines) -> DataFrame:
        return pages.along(
            pages.copies.dropna(subset="text"), text_before=lag_value("text")
        )

    word_diff = word_difference(F.col("text_before"), F.col("text"))
    changes = (
        history.with_texts()
        .per_page(with_previous_text)
        .withColumn("change", word_diff)
    )
    return changes.select(*REVISION_KEY, "contributor", "change.*")


def word_persistence(history: EditHistory) -> DataFrame:
    """Return the count, total lifetime and surviving count of the words each contributor introduced to a page.

    Each page's texts are co-located before the explode, so map-side aggregation reduces them to one row per word.
    """
    page_words = (
        get_edits_with_text(history)
        .withColumn("word", F.explode(F.array_distinct(words(F.col("text")))))
        .groupBy("page_id", "word")
        .agg(
            F.min_by("revision_id", "position").alias("revision_id"),
            F.sum("life").alias("seconds"),
            F.bool_or("is_current").alias("survives"),
        )
    )
    per_edit = page_words.groupBy(*REVISION_KEY).agg(
        F.count("*").alias("words_introduced"),
        F.sum("seconds").alias("word_seconds"),
        count_where(F.col("survives")).alias("words_surviving"),
    )
    totals = (
        F.sum(name).alias(name)
        for name in ["words_introduced", "word_seconds", "words_surviving"]
    )
    return (
        per_edit.join(history.copies.dropna(subset="contributor"), REVISION_KEY)
        .groupBy("contributor")
        .agg(*totals)
    )


def link_spread(history: EditHistory, min_pages: int = 3) -> DataFrame:
    """Return web hosts whose links were added to at least ``min_pages`` articles, with short-lived edit counts."""
    history_with_hosts = history.with_features(hosts=linked_hosts)
    edits = history_with_hosts.per_page(
        lambda pages: pages.placed(hosts_before=previous_non_null("hosts"))
    )
    added_hosts = F.array_except(
        "hosts", F.coalesce("hosts_before", F.array().cast("array<string>"))
    )
    host_stats = (
        edits.withColumn("host", F.explode(added_hosts))
        .groupBy("host")
        .agg(
            F.count("*").alias("additions"),
            count_where(F.col("is_short")).alias("short_additions"),
            F.count_distinct("page_id").alias("pages"),
            F.count_distinct("contributor").alias("contributors"),
        )
    )
    return host_stats.filter(F.col("pages") >= min_pages)
