"""Contributor listings, leaderboards and ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.operators.ranking import (
    descending_rank,
    top_n_per_group,
    with_row_numbers,
    with_rank_counts,
)
from editlife.plans.dashboard.metrics import unpivot_metrics
from editlife.plans.scoring.scores import METRICS, SCORE_COLUMNS

# Dashboard display names for the score columns.
HEADINGS = {
    "contributor": "User",
    "score_sum": "Sum",
    "score_avg": "Avg",
    "score_count": "Count",
    "is_registered": "isRegistered",
}

_ROW_KEY = ["contributor", "is_registered"]


def build_numbered_listing(scores: DataFrame) -> DataFrame:
    """Add ``row_no`` for pagination: names descending, the hidden (null) contributor last, registered first on ties."""
    numbered = with_row_numbers(scores, [], _ROW_KEY)
    return numbered.select(
        (F.col("group_rows") - F.col("place") + 1).alias("row_no"), *SCORE_COLUMNS
    )


def to_display_columns(listing: DataFrame) -> DataFrame:
    return listing.select(
        "row_no", *(F.col(name).alias(heading) for name, heading in HEADINGS.items())
    )


def from_display_columns(listing: DataFrame) -> DataFrame:
    return listing.select(
        "row_no", *(F.col(HEADINGS[name]).alias(name) for name in SCORE_COLUMNS)
    )


def build_leaderboards(
    scores: DataFrame, metrics: Sequence[str] = tuple(METRICS), top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` named contributors for each metric."""
    metric_values = unpivot_metrics(
        scores.filter(F.col("contributor").isNotNull()), metrics
    )
    top_contributors = top_n_per_group(
        metric_values,
        ["metric"],
        [F.desc("value"), F.desc("whole_value"), *_ROW_KEY],
        top_n,
    )
    return top_contributors.select(
        "metric", "place", *_ROW_KEY, F.col("value").alias("metric_value")
    )


def rank_contributors(scores: DataFrame) -> DataFrame:
    """Rank every scored, named contributor by each metric. Ties share a rank."""
    scored = scores.filter(
        F.col("contributor").isNotNull() & (F.col("score_count") > 0)
    )
    ranked = with_rank_counts(
        unpivot_metrics(scored, tuple(METRICS)), ["metric"], ["value", "whole_value"]
    )

    def pivot_metric(metric: str, value):
        return F.max(F.when(F.col("metric") == metric, value))

    return ranked.groupBy(*_ROW_KEY).agg(
        *(
            pivot_metric(metric, descending_rank()).alias(f"{metric.lower()}_rank")
            for metric in METRICS
        ),
        pivot_metric("Avg", F.col("rows_up_to") / F.col("group_rows")).alias(
            "avg_percentile"
        ),
    )
