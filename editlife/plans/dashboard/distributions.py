"""Score distributions for registered and anonymous contributors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.operators.ranking import exact_quantile, top_n_per_group, with_row_numbers
from editlife.plans.dashboard.metrics import DEFAULT_METRICS, unpivot_metrics
from editlife.plans.scoring.scores import METRICS, SCORE_COLUMNS

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def build_histograms(
    scores: DataFrame, metrics: Sequence[str] = DEFAULT_METRICS, bins: int = 20
) -> DataFrame:
    """Count contributors per metric, registration status and equal-width bin. Both statuses use the same bin edges."""
    metric_values = unpivot_metrics(scores, metrics)
    # Safe to broadcast: one row per metric, so at most three rows.
    bounds = F.broadcast(
        metric_values.groupBy("metric").agg(
            F.min("value").alias("lo"), F.max("value").alias("hi")
        )
    )
    min_value = F.col("lo")
    value_range = F.col("hi") - F.col("lo")
    bin_index = F.when(value_range == 0, 0).otherwise(
        F.least(
            F.lit(bins - 1), F.floor((F.col("value") - min_value) * bins / value_range)
        )
    )
    bin_counts = (
        metric_values.join(bounds, "metric")
        .groupBy(
            "metric", "is_registered", bin_index.cast("int").alias("bin"), "lo", "hi"
        )
        .count()
    )
    return bin_counts.select(
        "metric",
        "is_registered",
        "bin",
        (min_value + F.col("bin") * value_range / bins).alias("bin_low"),
        (min_value + (F.col("bin") + 1) * value_range / bins).alias("bin_high"),
        F.col("count").alias("contributors"),
    )


def summarize_metrics(
    scores: DataFrame, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Compute the range, mean and exact quantiles per metric and registration status, to avoid plotting every point."""
    keys = ["metric", "is_registered"]
    numbered = with_row_numbers(
        unpivot_metrics(scores, metrics).select(*keys, "value"), keys, ["value"]
    )
    return numbered.groupBy(*keys).agg(
        F.count("*").alias("contributors"),
        F.min("value").alias("min_value"),
        *(
            exact_quantile("value", quantile).alias(name)
            for name, quantile in _QUANTILES.items()
        ),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def sample_for_rug_plot(
    scores: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` contributors per registration status, using a seeded hash for reproducibility."""
    sample_hash = F.xxhash64(F.lit(seed), "contributor")
    return top_n_per_group(
        scores, ["is_registered"], [sample_hash, "contributor"], sample_size
    ).select(*SCORE_COLUMNS)
