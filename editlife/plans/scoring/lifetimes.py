"""Determine when each revision was replaced, using either timestamp order or parent links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.operators.groups import Groups
from editlife.operators.running import lead_value
from editlife.plans.scoring.revisions import REVISION_KEY

# Revisions can share a timestamp, so the remaining keys break ties to keep the result deterministic.
_HISTORY_ORDER = ["start_epoch", "revision_id", "contributor", "is_registered"]


def life(dump_time: int) -> Column:
    """Return the seconds from ``start_epoch`` to ``end_epoch``, or to ``dump_time`` if the revision was never replaced."""
    return (F.coalesce("end_epoch", F.lit(dump_time)) - F.col("start_epoch")).alias(
        "life"
    )


def with_end_by_time(revisions: DataFrame, by_history: Groups) -> DataFrame:
    """Add ``end_epoch``, the start time of the next revision in the same history, regardless of contributor."""
    return by_history.scan(
        revisions, _HISTORY_ORDER, end_epoch=lead_value("start_epoch")
    )


def with_end_by_parent(revisions: DataFrame) -> DataFrame:
    """Add ``child_id`` and ``end_epoch`` from each revision's earliest child, ignoring self-references."""
    first_children = (
        revisions.filter(
            ~F.col("parent_id").eqNullSafe(F.col("revision_id"))
            & F.col("start_epoch").isNotNull()
        )
        .groupBy("page_id", F.col("parent_id").alias("revision_id"))
        .agg(
            F.min(F.struct("start_epoch", F.col("revision_id").alias("id"))).alias(
                "child"
            )
        )
        .select(
            *REVISION_KEY,
            F.col("child.id").alias("child_id"),
            F.col("child.start_epoch").alias("end_epoch")
        )
    )
    return revisions.join(first_children, REVISION_KEY, "left")


def join_parents_to_children(revisions: DataFrame, dump_time: int) -> DataFrame:
    """Return one row per parent-child revision pair within a page. Revisions without children produce no rows."""
    children = revisions.select(
        "page_id",
        F.col("parent_id").alias("revision_id"),
        F.col("revision_id").alias("child_id"),
        F.col("start_epoch").alias("end_epoch"),
    ).dropna(subset=REVISION_KEY)
    parents = revisions.select(*REVISION_KEY, "contributor", "start_epoch")
    join_keys = revisions.select(
        "page_id", F.explode(F.array_compact(F.array("revision_id", "parent_id")))
    )
    by_parent = Groups.measure(join_keys.toDF(*REVISION_KEY), *REVISION_KEY)
    pairs = (
        by_parent.join_both_hot(children, parents)
        if by_parent.slices
        else children.join(parents, REVISION_KEY)
    )
    return pairs.select(
        *REVISION_KEY,
        "child_id",
        "contributor",
        "start_epoch",
        "end_epoch",
        life(dump_time)
    )
