"""Validation and selection of score metrics by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from editlife.plans.scoring.scores import METRICS

DEFAULT_METRICS = ("Sum",)


def validate_metrics(metrics: Sequence[str]) -> None:
    unknown = [name for name in metrics if name not in METRICS]
    if unknown or not metrics:
        raise ValueError(
            f"choose metrics among {', '.join(METRICS)}; got {list(metrics)}"
        )


def unpivot_metrics(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot each score row into one row per selected ``metric``, dropping rows with a null ``value``.

    ``whole_value`` holds the exact value of integer metrics, since large values lose precision as doubles.
    """
    validate_metrics(metrics)
    metric_structs = []
    for metric in dict.fromkeys(metrics):
        column = METRICS[metric]
        long_value = (
            F.col(column)
            if scores.schema[column].dataType == LongType()
            else F.lit(0).cast("long")
        )
        value = F.col(column).cast("double")
        metric_structs.append(
            F.struct(
                F.lit(metric).alias("metric"),
                value.alias("value"),
                long_value.alias("whole_value"),
            )
        )
    return scores.select(
        "contributor", "is_registered", F.inline(F.array(*metric_structs))
    ).filter(F.col("value").isNotNull())
