"""Cluster active contributors into behavioural segments."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import QUICK_SECONDS
from editlife.functions.aggregates import count_where, safe_divide
from editlife.plans.history.edits import EditHistory
from editlife.plans.models.fitting import fit
from editlife.reporting import RunReport
from editlife.session import run_concurrently
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import materialize_with_aggregates

FEATURE_COLUMNS = ["log_edits", "log_life", "quick_share"]


def build_segment_features(history: EditHistory, min_edits: int = 5) -> DataFrame:
    """Build volume, lifetime and quick-replacement features for contributors with at least ``min_edits`` edits."""
    edit_count = F.count("*")
    features = history.named_edits.groupBy("contributor").agg(
        edit_count.alias("edits"),
        F.log(edit_count).alias("log_edits"),
        F.log1p(safe_divide(F.sum("life"), edit_count)).alias("log_life"),
        safe_divide(
            count_where(~F.col("is_live") & (F.col("life") < QUICK_SECONDS)), edit_count
        ).alias("quick_share"),
    )
    return features.filter(F.col("edits") >= min_edits).drop("edits")


def contributor_segments(
    history: EditHistory,
    centroid_table: VersionedTable,
    report: RunReport,
    num_segments: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return each contributor's features and ``segment``, from the best of ``num_runs`` k-means fits on z-scores.

    Overwrites ``centroid_table`` with each segment's feature means and size.
    """
    features, feature_stats = materialize_with_aggregates(
        build_segment_features(history),
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURE_COLUMNS
        ),
    )
    z_scores = {
        f"{name}_scaled": (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, feature_stats)
    }
    points = features.withColumns(z_scores)
    if any(has_variance for _, _, has_variance in feature_stats):
        with report.stage("fit"):
            model = _fit_best_kmeans(points, list(z_scores), num_segments, num_runs)
        report.record(
            {"sum of squared distances": model.stages[-1].summary.trainingCost}
        )
        points = model.transform(points)
    else:
        points = points.withColumn("segment", F.lit(0))
    centroid_table.replace(
        points.groupBy("segment").agg(
            *(F.avg(name).alias(name) for name in [*FEATURE_COLUMNS, *z_scores]),
            F.count("*").alias("contributors"),
        )
    )
    return points.select("contributor", *FEATURE_COLUMNS, "segment")


def _fit_best_kmeans(
    points: DataFrame, feature_cols: list[str], num_segments: int, num_runs: int
) -> PipelineModel:
    def fit_with_seed(seed: int) -> PipelineModel:
        return fit(
            KMeans(k=num_segments, seed=seed, predictionCol="segment"),
            points,
            feature_cols,
        )

    models = run_concurrently(
        points.sparkSession, fit_with_seed, range(num_runs), at_once=num_runs
    )
    return min(models, key=lambda model: model.stages[-1].summary.trainingCost)
