"""Flag likely bad actors and select the edits that moderators should review first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.operators.groups import Groups
from editlife.operators.ranking import top_n_per_group
from editlife.operators.running import group_size, running_row_number
from editlife.sources.folders import materialize

MIN_EDITS = 5


def filter_eligible_scores(scores: DataFrame, min_edits: int = MIN_EDITS) -> DataFrame:
    """Return one row per named contributor with enough edits for a meaningful mean lifetime."""
    eligible_scores = scores.filter(
        F.col("contributor").isNotNull() & (F.col("score_count") >= min_edits)
    )
    return eligible_scores.select("contributor", "score_avg", "score_count").distinct()


def flag_low_persistence(
    scores: DataFrame, min_edits: int = MIN_EDITS, num_bands: int = 10
) -> DataFrame:
    """Return eligible contributors whose mean lifetime is in the lowest ``1 / num_bands``, including ties."""
    eligible_scores = materialize(filter_eligible_scores(scores, min_edits))
    means = eligible_scores.select("score_avg")
    ranked_means = Groups.measure(means).scan(
        means, ["score_avg"], place=running_row_number(), group_rows=group_size()
    )
    cutoff_row = ranked_means.filter(
        F.col("place") == F.ceil(F.col("group_rows") / num_bands)
    ).first()
    threshold = F.lit(cutoff_row["score_avg"] if cutoff_row else None).cast("double")
    return eligible_scores.filter(F.col("score_avg") <= threshold).withColumn(
        "threshold", threshold
    )


def find_shortest_replaced_edits(
    edits: DataFrame, flagged: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each flagged contributor's shortest-lived edits replaced by someone else, with the replacing contributor."""
    replaced_edits = edits.filter(
        F.col("contributor").isNotNull() & F.col("is_replaced_by_other")
    )
    # Take the top N per contributor first so that highly active contributors do not skew the join.
    shortest_edits = top_n_per_group(
        replaced_edits, ["contributor"], ["life", "page_id", "revision_id"], top_n
    )
    return shortest_edits.join(flagged, "contributor", "semi").select(
        "contributor",
        "place",
        "page_id",
        "revision_id",
        "start_epoch",
        "life",
        "next_revision_id",
        "next_contributor",
    )
