"""Detect breaches of the three-revert rule: at most three reverts per contributor and article within a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlife.functions.epochs import DAY
from editlife.operators.lookback import BLOCK, IS_OWN_BLOCK, overlapping_blocks
from editlife.plans.content.reverts import with_reverts
from editlife.plans.history.edits import EditHistory


def revert_limit_breaches(
    history: EditHistory, allowed: int = 3, span: int = DAY
) -> DataFrame:
    """Summarize reverts exceeding ``allowed`` in any sliding window of ``span`` seconds, per article and contributor.

    Self-reverts are excluded.
    """
    keys = ["page_id", "contributor"]
    is_other_contributor = ~F.col("contributor").eqNullSafe(
        F.col("previous_contributor")
    )
    reverts = (
        with_reverts(history)
        .dropna(subset=["undone_edits", "contributor"])
        .filter(is_other_contributor)
    )
    reverts_per_second = reverts.groupBy(*keys, "start_epoch").agg(
        F.count("*").alias("reverts")
    )
    lookback_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy("start_epoch")
        .rangeBetween(1 - span, 0)
    )
    return (
        overlapping_blocks(reverts_per_second, "start_epoch", span - 1, span)
        .withColumn("in_span", F.sum("reverts").over(lookback_window))
        .filter(F.col(IS_OWN_BLOCK) & (F.col("in_span") > allowed))
        .groupBy(*keys)
        .agg(
            F.sum(F.least("reverts", F.col("in_span") - allowed)).alias(
                "excess_reverts"
            ),
            F.max("in_span").alias("peak_reverts"),
            F.min("start_epoch").alias("first_epoch"),
            F.max("start_epoch").alias("last_epoch"),
        )
    )
