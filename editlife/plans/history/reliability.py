"""Split-half reliability of mean edit lifetime as a contributor metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import safe_divide
from editlife.operators.groups import Groups
from editlife.operators.ranking import with_rank_counts
from editlife.operators.running import running_row_number
from editlife.plans.history.edits import EditHistory
from editlife.sources.folders import materialize


def score_reliability(history: EditHistory) -> DataFrame:
    """Correlate the two scores from ``compute_split_half_scores`` within each page-count bucket.

    ``correlation`` is Spearman's, with average ranks for ties, and is null if all scores in either half are equal.
    The bucket at which it becomes high indicates how many articles a contributor must edit to get a reliable score.
    """
    ranked = _with_centred_ranks(
        _with_centred_ranks(compute_split_half_scores(history), "first"), "second"
    )
    first_rank = F.col("first")
    second_rank = F.col("second")
    denominator = F.sqrt(
        F.sum(first_rank * first_rank).cast("double")
        * F.sum(second_rank * second_rank).cast("double")
    )
    correlation = safe_divide(
        F.sum(first_rank * second_rank).cast("double"), denominator
    )
    return ranked.groupBy("min_pages").agg(
        F.count("*").alias("contributors"), correlation.alias("correlation")
    )


def compute_split_half_scores(history: EditHistory) -> DataFrame:
    """Compute mean edit lifetime on the ``first`` and ``second`` half of each multi-page contributor's pages.

    Pages alternate between halves in id order. The split is by page because lifetimes within a page are not
    independent. ``min_pages`` is the page count rounded down to a power of two.
    """
    aggregates = F.sum("life").alias("seconds"), F.count("*").alias("edits")
    page_totals = materialize(
        history.named_edits.groupBy("contributor", "page_id").agg(*aggregates)
    )
    numbered_pages = Groups.measure(page_totals, "contributor").scan(
        page_totals, ["page_id"], place=running_row_number()
    )

    def mean_lifetime(parity: int) -> Column:
        in_half = F.col("place") % 2 == parity
        return safe_divide(
            F.sum(F.when(in_half, F.col("seconds"))),
            F.sum(F.when(in_half, F.col("edits"))),
        )

    bucket = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.count("*"))) - 1
    ).alias("min_pages")
    scores = numbered_pages.groupBy("contributor").agg(
        bucket, mean_lifetime(1).alias("first"), mean_lifetime(0).alias("second")
    )
    return scores.filter(F.col("min_pages") > 1)


def _with_centred_ranks(scores: DataFrame, score_column: str) -> DataFrame:
    """Replace each score with its centred rank within the bucket, doubled to give integers that sum exactly."""
    centred_rank = F.col("rows_below") + F.col("rows_up_to") - F.col("group_rows")
    ranked = with_rank_counts(scores, ["min_pages"], [score_column])
    return ranked.withColumn(score_column, centred_rank.cast("decimal(13, 0)")).select(
        "min_pages", "first", "second"
    )
