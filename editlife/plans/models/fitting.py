"""Shared helpers for fitting, saving, applying and evaluating models."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where
from editlife.sources.commits import VersionedTable


def fit(
    estimator: Estimator,
    df: DataFrame,
    feature_cols: Sequence[str],
    target_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit ``estimator`` on the feature and target columns and return it in a pipeline with its vector assembler."""
    train_df = df.select(
        *(F.col(name).cast("double") for name in [*feature_cols, *target_cols])
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return PipelineModel([assembler, estimator.fit(assembler.transform(train_df))])


def make_column_transformer(name: str, expression: str) -> Transformer:
    """Create a pipeline stage that adds a column from a SQL expression and is saved with the model."""
    return SQLTransformer(statement=f"SELECT *, {expression} AS {name} FROM __THIS__")


def require_finite(*parameters: float) -> None:
    if not all(map(math.isfinite, parameters)):
        raise ArithmeticError(f"the fit has diverged to {parameters}")


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a ridge logistic regression, falling back to the smoothed positive rate if either class is missing.

    With so few features, Newton's method converges in a few passes over the data, and precisely enough that the
    model does not depend on partitioning.
    """
    positives, count = df.agg(count_where(F.col(label_col)), F.count(label_col)).first()
    if positives in (0, count):
        return PipelineModel(
            [make_column_transformer("risk", f"{(positives + 1) / (count + 2)!r}D")]
        )
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol=label_col, predictionCol="risk", regParam=0.005
    )
    model = fit(regression, df, feature_cols, [label_col])
    require_finite(model.stages[-1].intercept, *model.stages[-1].coefficients)
    return model


def with_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of the positive class."""
    return model.transform(df).select(*df.columns, "risk")


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model as a new version under ``folder``. The previous version stays usable until the write completes."""
    VersionedTable(spark, folder).add(model.write().save)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    model_path = VersionedTable(spark, folder).current()
    if model_path is None:
        raise FileNotFoundError(f"{folder} holds no saved model")
    return PipelineModel.load(model_path)


def evaluate_classifier(predictions: DataFrame, label_col: str) -> dict[str, object]:
    """Return the class counts and, if both classes are present, the ROC AUC of ``risk``."""
    positives, negatives = predictions.agg(
        count_where(F.col(label_col)), count_where(~F.col(label_col))
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=label_col
    )
    auc = (
        evaluator.evaluate(predictions.select("risk", F.col(label_col).cast("double")))
        if positives and negatives
        else None
    )
    return {"positives": positives, "negatives": negatives, "area under ROC": auc}


def compute_rank_correlation(
    df: DataFrame, x_col: str, y_col: str
) -> dict[str, object]:
    """Return the row count and, given at least two rows, the Spearman correlation of the two columns."""
    count = df.count()
    pairs = VectorAssembler(inputCols=[x_col, y_col], outputCol="pair").transform(df)
    correlation = (
        float(Correlation.corr(pairs, "pair", "spearman").first()[0][0, 1])
        if count > 1
        else None
    )
    return {"rows": count, "Spearman correlation": correlation}
