"""Select the revision to restore for articles last edited by a confirmed bad actor.

Revisions are selected by ID and timestamp. Text is loaded afterwards, for at most two revisions per planned article.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import FEED_END_TIME
from editlife.operators.lookups import KeySet, join_narrow
from editlife.plans.history.edits import EDIT_ORDER, EditHistory
from editlife.plans.moderation.verdicts import get_final_verdicts
from editlife.plans.scoring.revisions import REVISION_KEY, select_feed_edits
from editlife.reporting import RunReport
from editlife.sources.database import Database
from editlife.sources.folders import materialize, release

ROLLBACK_TABLE = "rollback_plan"


def publish_rollback_plan(
    history: EditHistory,
    feed: DataFrame,
    verdicts: DataFrame,
    database: Database,
    end_time: int = FEED_END_TIME,
) -> RunReport:
    """Overwrite the rollback table with the output of ``rollback_plan`` and report the stored row count."""
    report = RunReport("rollback")
    with report.stage("plan"):
        plan = rollback_plan(history, feed, verdicts, end_time)
    with report.stage("write"):
        database.overwrite(ROLLBACK_TABLE, plan)
    with report.stage("read back"):
        report.record({"rows": database.count(ROLLBACK_TABLE)})
    return report


def rollback_plan(
    history: EditHistory,
    feed: DataFrame,
    verdicts: DataFrame,
    end_time: int = FEED_END_TIME,
) -> DataFrame:
    """Return one row per article whose latest edit, in the history or the feed up to ``end_time``, is by a bad actor.

    A contributor's latest verdict applies to all their edits. The revision to restore is the latest one that has text
    and whose author is not a confirmed bad actor; hidden authors qualify. The ``action`` is ``keep`` if the article
    already has that text, ``review`` if no such revision exists, and ``restore`` otherwise.
    """
    feed_edits = select_feed_edits(feed).filter(F.col("start_epoch") <= end_time)
    stored_edits = history.with_features(has_text=F.isnotnull).copies
    metadata_columns = "start_epoch", "contributor", "has_text"
    edits = materialize(
        _union_and_deduplicate(
            stored_edits,
            feed_edits.withColumn("has_text", F.isnotnull("text")),
            *metadata_columns
        )
    )
    pages = materialize(_find_pages_to_roll_back(edits, verdicts))
    release(edits)

    revision_ids = F.explode(
        F.array_compact(F.array("revision_id", "restore_revision_id"))
    ).alias("revision_id")
    keys = KeySet(pages.select("page_id", revision_ids))
    texts = materialize(
        _union_and_deduplicate(
            history.texts_of(keys), keys.candidates(feed_edits), "text"
        )
    )
    restore_texts = texts.toDF("page_id", "restore_revision_id", "restore_text")
    pages_with_texts = pages.join(texts, REVISION_KEY).join(
        restore_texts, ["page_id", "restore_revision_id"], "left"
    )
    action = (
        F.when(F.isnull("restore_revision_id"), "review")
        .when(F.col("text") == F.col("restore_text"), "keep")
        .otherwise("restore")
    )
    return pages_with_texts.select(
        *REVISION_KEY,
        "contributor",
        action.alias("action"),
        "restore_revision_id",
        "restore_text",
        "undone_edits"
    )


def _union_and_deduplicate(
    stored_edits: DataFrame, feed_edits: DataFrame, *columns: str
) -> DataFrame:
    """Return the key and ``columns`` of each distinct revision, preferring stored rows over feed rows."""
    prioritized_sources = [
        df.select(
            *REVISION_KEY,
            F.struct(F.lit(priority).alias("turn"), *columns).alias("copy")
        )
        for priority, df in enumerate([stored_edits, feed_edits])
    ]
    deduplicated = (
        DataFrame.unionByName(*prioritized_sources)
        .groupBy(*REVISION_KEY)
        .agg(F.min("copy").alias("copy"))
    )
    return deduplicated.select(*REVISION_KEY, "copy.*").drop("turn")


def _find_pages_to_roll_back(edits: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build the plan without text. Max and count aggregate map-side, so no task has to hold a page's full history."""
    edits_with_verdicts = join_narrow(
        edits,
        get_final_verdicts(verdicts).select("contributor", "is_bad"),
        ["contributor"],
        "left",
    )
    sort_key = F.struct(*EDIT_ORDER)
    is_restorable = F.col("has_text") & ~F.col("is_bad").eqNullSafe(True)
    page_summaries = edits_with_verdicts.groupBy("page_id").agg(
        F.max(F.struct(*EDIT_ORDER, "contributor", "is_bad")).alias("last"),
        F.max(F.when(is_restorable, sort_key)).alias("target"),
    )
    affected_pages = materialize(page_summaries.filter(F.col("last.is_bad")))
    edits_to_undo = join_narrow(
        edits, affected_pages.select("page_id", "target"), ["page_id"]
    ).filter(sort_key > F.col("target"))
    undo_counts = edits_to_undo.groupBy("page_id").agg(
        F.count("*").alias("undone_edits")
    )
    restore_revision_id = F.col("target.revision_id").alias("restore_revision_id")
    pages_with_counts = affected_pages.join(undo_counts, "page_id", "left")
    return pages_with_counts.select(
        "page_id",
        "last.revision_id",
        "last.contributor",
        restore_revision_id,
        "undone_edits",
    )
