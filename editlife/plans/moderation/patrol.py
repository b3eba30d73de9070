"""Time-to-revert metrics for unwanted edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.epochs import HOUR, floor_div
from editlife.operators.ranking import exact_quantile, with_row_numbers
from editlife.plans.content.reverts import with_reverts
from editlife.plans.history.edits import EditHistory


def revert_delays_by_hour(history: EditHistory) -> DataFrame:
    """Summarize the delay until another contributor reverted an edit, by the UTC hour the edit was saved.

    Hours with long delays need more patrollers, and lifetimes in those hours are a weaker signal of edit quality.
    """
    saved_epoch = F.col("restored.end_epoch")
    is_other_contributor = ~F.col("contributor").eqNullSafe(
        F.col("previous_contributor")
    )
    hour = F.pmod(floor_div(saved_epoch, HOUR), F.lit(24)).cast("int")
    delays = (
        with_reverts(history)
        .filter(F.col("undone_edits").isNotNull() & is_other_contributor)
        .select(hour.alias("hour"), (F.col("start_epoch") - saved_epoch).alias("delay"))
    )
    return (
        with_row_numbers(delays, ["hour"], ["delay"])
        .groupBy("hour")
        .agg(
            F.count("*").alias("reverts"),
            exact_quantile("delay", 0.5).alias("median_seconds"),
            exact_quantile("delay", 0.9).alias("p90_seconds"),
        )
    )
