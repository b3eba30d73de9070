"""Revert detection and derived metrics. Texts are compared by their SHA-256 digests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where, explode_range, safe_divide
from editlife.functions.text import text_digest
from editlife.operators.lookback import BLOCK, IS_OWN_BLOCK, overlapping_blocks
from editlife.operators.running import lag_value
from editlife.plans.history.edits import EditHistory, PageTimelines

# A revert restores the text of an edit between 2 and this many positions earlier.
REVERT_LOOKBACK = 16

_EDITS_PER_BLOCK = 4096


def with_reverts(history: EditHistory) -> DataFrame:
    """Return all edits with ``previous_contributor``, plus the ``restored`` edit and ``undone_edits`` for reverts."""
    return history.with_features(digest=text_digest).per_page(_with_reverts)


def _with_reverts(pages: PageTimelines) -> DataFrame:
    edits = pages.placed(previous_contributor=lag_value("contributor"))
    digest_window = Window.partitionBy("page_id", BLOCK, "digest").orderBy("position")
    previous_match = F.lag(F.struct("position", "revision_id", "end_epoch")).over(
        digest_window
    )
    matched = (
        overlapping_blocks(edits, "position", REVERT_LOOKBACK, _EDITS_PER_BLOCK)
        .withColumn("restored", previous_match)
        .filter(IS_OWN_BLOCK)
    )
    edits_between = F.col("position") - F.col("restored.position") - 1
    is_revert = F.col("digest").isNotNull() & edits_between.between(
        1, REVERT_LOOKBACK - 1
    )
    return matched.withColumn(
        "undone_edits", F.when(is_revert, edits_between.cast("int"))
    )


def identity_reverts(history: EditHistory) -> DataFrame:
    """Return each revert with the edit it restores and the time elapsed since the first undone edit."""
    return (
        with_reverts(history)
        .dropna(subset="undone_edits")
        .select(
            "page_id",
            "revision_id",
            "contributor",
            F.col("restored.revision_id").alias("restored_revision_id"),
            "undone_edits",
            (F.col("start_epoch") - F.col("restored.end_epoch")).alias(
                "seconds_to_revert"
            ),
        )
    )


def revert_rates(history: EditHistory) -> DataFrame:
    """Count each contributor's reverts, self-reverted edits and edits reverted by others.

    An edit undone more than once is classified by its first revert.
    """
    offset = F.col("back")
    exploded = with_reverts(history).withColumn(
        "back", explode_range(F.lit(0), F.coalesce("undone_edits", F.lit(0)))
    )
    edits = exploded.groupBy("page_id", F.col("position") - offset).agg(
        F.max(F.when(offset == 0, F.col("contributor"))).alias("contributor"),
        F.bool_or((offset == 0) & F.col("undone_edits").isNotNull()).alias("is_revert"),
        F.min(F.when(offset > 0, F.struct("back", "contributor"))).alias("undone"),
    )
    is_self_reverted = F.col("undone.contributor").eqNullSafe(F.col("contributor"))
    reverted_count = count_where(F.col("undone").isNotNull() & ~is_self_reverted)
    return (
        edits.filter(F.col("contributor").isNotNull())
        .groupBy("contributor")
        .agg(
            F.count("*").alias("edits"),
            count_where(F.col("is_revert")).alias("reverts_made"),
            count_where(is_self_reverted).alias("self_reverted"),
            reverted_count.alias("reverted"),
            safe_divide(reverted_count, F.count("*")).alias("revert_rate"),
        )
    )


def edit_wars(history: EditHistory, min_reverts: int = 2) -> DataFrame:
    """Return pairs of contributors who each reverted the other at least ``min_reverts`` times on one article."""
    reverter = F.col("contributor")
    target = F.col("previous_contributor")
    revert_counts = (
        with_reverts(history)
        .filter(F.col("undone_edits").isNotNull() & (reverter != target))
        .groupBy(
            "page_id",
            F.least(reverter, target).alias("contributor_a"),
            F.greatest(reverter, target).alias("contributor_b"),
        )
        .agg(
            count_where(reverter < target).alias("reverts_by_a"),
            count_where(reverter > target).alias("reverts_by_b"),
            F.min("start_epoch").alias("first_epoch"),
            F.max("start_epoch").alias("last_epoch"),
        )
    )
    return revert_counts.filter(F.least("reverts_by_a", "reverts_by_b") >= min_reverts)


def version_scores(history: EditHistory) -> DataFrame:
    """Compute scores that credit a version's total lifetime to its original author rather than whoever restored it."""
    null_digest_key = F.when(F.col("digest").isNull(), F.col("revision_id"))
    versions = (
        history.with_features(digest=text_digest)
        .edits.groupBy("page_id", "digest", null_digest_key)
        .agg(
            F.min_by("contributor", "position").alias("contributor"),
            F.count("*").alias("edits"),
            F.sum("life").alias("life"),
        )
    )
    return versions.groupBy("contributor").agg(
        F.count("*").alias("versions"),
        count_where(F.col("edits") > 1).alias("repeated_versions"),
        F.sum("life").alias("score_sum"),
        safe_divide(F.sum("life"), F.count("*")).alias("score_avg"),
    )
