"""Compare moderator verdicts with contributor scores and edit activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import FEED_END_TIME
from editlife.functions.aggregates import count_where, safe_divide
from editlife.functions.epochs import DAY, epoch_seconds
from editlife.operators.groups import Groups
from editlife.operators.ranking import with_rank_counts
from editlife.plans.scoring.flags import filter_eligible_scores
from editlife.plans.scoring.revisions import select_feed_edits

_VERDICT_ORDER = ["decided_at", "verdict_id"]


def get_final_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each contributor's latest verdict with a non-null ``is_bad``."""
    latest = F.max(F.struct(*_VERDICT_ORDER, "is_bad")).alias("latest")
    return (
        verdicts.dropna(subset="is_bad")
        .groupBy("contributor")
        .agg(latest)
        .select("contributor", "latest.*")
    )


def summarize_verdicts_by_persistence(
    scores: DataFrame, verdicts: DataFrame, num_bands: int = 10
) -> DataFrame:
    """Return the share of bad actors among contributors with a verdict, per quantile band of mean lifetime.

    This tests whether low scores indicate bad actors. Band 1 is the lowest, and ties share a band, so with ten bands
    the first contains exactly the contributors flagged for low persistence.
    """
    ranked_scores = with_rank_counts(filter_eligible_scores(scores), [], ["score_avg"])
    band = (
        F.floor(F.col("rows_below") * num_bands / F.col("group_rows")).cast("int") + 1
    )
    verdict_count = F.count("is_bad")
    bad_actor_count = count_where(F.col("is_bad"))
    return (
        ranked_scores.join(get_final_verdicts(verdicts), "contributor", "left")
        .groupBy(band.alias("band"))
        .agg(
            F.max("score_avg").alias("highest_avg"),
            F.count("*").alias("contributors"),
            verdict_count.alias("judged"),
            bad_actor_count.alias("judged_bad"),
            safe_divide(bad_actor_count, verdict_count).alias("bad_share"),
        )
    )


def count_edits_around_verdicts(
    feed: DataFrame,
    verdicts: DataFrame,
    span: int = 14 * DAY,
    end_time: int = FEED_END_TIME,
) -> DataFrame:
    """Count each bad actor's article edits in the ``span`` seconds before and after their first bad-actor verdict.

    Verdicts whose window extends past the feed's ``end_time`` are excluded: partial counts would make them look effective.
    """
    first_verdicts = (
        verdicts.filter("is_bad")
        .groupBy("contributor")
        .agg(F.min(F.struct(*_VERDICT_ORDER)).alias("first"))
    )
    decided_epoch = epoch_seconds(F.col("first.decided_at")).alias("decided_epoch")
    eligible_verdicts = first_verdicts.select(
        "contributor", "first.verdict_id", decided_epoch
    ).filter(F.col("decided_epoch") + span <= end_time)

    edits = select_feed_edits(feed).select("contributor", "revision_id", "start_epoch")
    offset = F.col("start_epoch") - F.col("decided_epoch")
    counts = (
        Groups.measure(edits, "contributor")
        .join(edits.distinct(), eligible_verdicts)
        .groupBy("contributor")
        .agg(
            count_where(offset.between(-span, -1)).alias("edits_before"),
            count_where(offset.between(0, span - 1)).alias("edits_after"),
        )
    )
    return eligible_verdicts.join(counts, "contributor", "left").fillna(
        0, ["edits_before", "edits_after"]
    )
