"""Estimate each contributor's typical edit lifetime, adjusting for sample size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import safe_divide
from editlife.plans.history.edits import EditHistory
from editlife.sources.folders import materialize

# Z-score for a two-sided 95% interval of a normal distribution.
_CONFIDENCE_Z_SCORE = 1.96


def typical_lives(history: EditHistory) -> DataFrame:
    """Estimate the geometric mean lifetime of each contributor's replaced edits, with shrinkage and a 95% interval.

    A raw mean would rank a contributor with a single long-lived edit first. This empirical Bayes estimate shrinks
    towards the grand mean on the log scale. The weight of a contributor's own mean increases with their edit count
    and with the ratio of between-contributor to within-contributor variance.
    """
    log_life = F.log1p("life")
    edit_count = F.col("edits")
    sample_mean = F.col("own")
    stats = materialize(
        history.named_edits.filter(~F.col("is_live"))
        .groupBy("contributor")
        .agg(
            F.count("*").alias("edits"),
            F.avg(log_life).alias("own"),
            F.var_pop(log_life).alias("scatter"),
        )
    )
    pooled_var = F.coalesce(
        safe_divide(F.sum(F.col("scatter") * edit_count), F.sum(edit_count - 1)),
        F.lit(0.0),
    )
    excess_var = F.greatest(
        F.var_pop(sample_mean) - pooled_var * F.avg(1 / edit_count), F.lit(0.0)
    )
    grand_mean, within_var, between_var = (
        value or 0.0
        for value in stats.agg(F.avg(sample_mean), pooled_var, excess_var).first()
    )

    weight = F.coalesce(
        safe_divide(F.lit(between_var), between_var + within_var / edit_count),
        F.lit(1.0),
    )
    estimate = grand_mean + weight * (sample_mean - grand_mean)
    margin = _CONFIDENCE_Z_SCORE * F.sqrt(weight * within_var / edit_count)

    def to_seconds(log_value: Column) -> Column:
        return F.greatest(F.expm1(log_value), F.lit(0.0))

    return stats.select(
        "contributor",
        "edits",
        to_seconds(estimate).alias("typical_life"),
        to_seconds(estimate - margin).alias("low"),
        to_seconds(estimate + margin).alias("high"),
    )
