"""Compare lifetimes derived from parent links with lifetimes derived from timestamp order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where, score_columns
from editlife.plans.history.edits import EditHistory
from editlife.plans.scoring.lifetimes import with_end_by_parent, life
from editlife.plans.scoring.revisions import REVISION_KEY
from editlife.reporting import RunReport
from editlife.sources.folders import materialize


def parent_link_scores(history: EditHistory) -> DataFrame:
    """Compute scores from lifetimes that end at an edit's earliest child. ``childless`` counts edits with no child."""
    lifetimes = with_end_by_parent(history.copies).select(
        "contributor", "child_id", life(history.dump_time)
    )
    return lifetimes.groupBy("contributor").agg(
        *score_columns(), count_where(F.col("child_id").isNull()).alias("childless")
    )


def find_successor_mismatches(history: EditHistory, report: RunReport) -> DataFrame:
    """Return edits whose chronological successor differs from their earliest child.

    Each matching strategy is materialized and timed separately.
    """
    with report.stage("match by time"):
        by_time = materialize(
            history.edits.select(
                *REVISION_KEY,
                F.col("next_revision_id").alias("next_by_time"),
                F.col("life").alias("life_by_time"),
            )
        )
    with report.stage("match by parent"):
        by_parent = materialize(
            with_end_by_parent(history.copies).select(
                *REVISION_KEY,
                F.col("child_id").alias("next_by_parent"),
                life(history.dump_time).alias("life_by_parent"),
            )
        )
    mismatches = by_time.join(by_parent, REVISION_KEY).filter(
        ~F.col("next_by_time").eqNullSafe(F.col("next_by_parent"))
    )
    return mismatches.select(
        *REVISION_KEY,
        "next_by_time",
        "next_by_parent",
        "life_by_time",
        "life_by_parent",
    )
