"""Estimate each contributor's effect on edit lifetime, controlling for the pages they edit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.operators.groups import Groups
from editlife.plans.history.edits import EditHistory
from editlife.sources.folders import materialize, materialize_with_aggregates, release


def page_adjusted_effects(
    history: EditHistory, ridge: float = 5.0, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each contributor's ``life_factor`` by ridge regression of log lifetime on contributor and page effects.

    The page effects are eliminated, and the remaining system is solved by preconditioned conjugate gradients. Its
    matrix is diagonally dominant by a known ``margin`` per row, so the largest residual-to-margin ratio bounds the
    error of every effect. Iteration stops when that bound is within ``tolerance``.
    """
    pair_stats, (global_mean,) = materialize_with_aggregates(
        history.named_edits.filter(~F.col("is_live"))
        .groupBy("contributor", "page_id")
        .agg(F.count("*").alias("edits"), F.sum(F.log1p("life")).alias("log_life")),
        F.coalesce(F.sum("log_life") / F.sum("edits"), F.lit(0.0)),
    )
    by_page = history.by_page
    by_contributor = Groups.measure(pair_stats, "contributor")
    centred = pair_stats.withColumn(
        "deviation", F.col("log_life") - global_mean * F.col("edits")
    )
    page_stats = centred.groupBy("page_id").agg(
        (F.sum("edits") + ridge).alias("page_weight"),
        F.sum("deviation").alias("page_deviation"),
    )
    pair_stats = materialize(
        by_page.join(centred, page_stats).withColumn(
            "page_share", F.col("edits") / F.col("page_weight")
        )
    )

    def with_matrix_product(state: DataFrame) -> DataFrame:
        """Add ``product``, the system matrix multiplied by the ``direction`` vector."""
        pair_directions = by_contributor.join(
            pair_stats, state.select("contributor", "direction")
        )
        page_terms = pair_directions.groupBy("page_id").agg(
            F.sum(F.col("page_share") * F.col("direction")).alias("pull")
        )
        coupling_terms = (
            by_page.join(pair_stats, page_terms)
            .groupBy("contributor")
            .agg(F.sum(F.col("edits") * F.col("pull")).alias("pulled"))
        )
        product = F.col("weight") * F.col("direction") - F.col("pulled")
        return (
            state.join(coupling_terms, "contributor")
            .withColumn("product", product)
            .drop("pulled")
        )

    weight, residual, direction, product = map(
        F.col, ["weight", "residual", "direction", "product"]
    )
    state = pair_stats.groupBy("contributor").agg(
        F.sum("edits").alias("edits"),
        (F.sum("edits") + ridge).alias("weight"),
        (ridge * (1 + F.sum("page_share"))).alias("margin"),
        F.sum(F.col("deviation") - F.col("page_share") * F.col("page_deviation")).alias(
            "residual"
        ),
        F.lit(0.0).alias("effect"),
    )
    state = checkpoint = materialize(state.withColumn("direction", residual / weight))
    while True:
        state, (error_bound, residual_sq, curvature, cross_term, product_sq) = (
            materialize_with_aggregates(
                with_matrix_product(state),
                F.max(F.abs(residual) / F.col("margin")),
                F.sum(residual * residual / weight),
                F.sum(direction * product),
                F.sum(residual * product / weight),
                F.sum(product * product / weight),
            )
        )
        release(checkpoint)
        checkpoint = state
        if error_bound is None or error_bound <= tolerance:
            return state.select(
                "contributor", "edits", F.exp("effect").alias("life_factor")
            )
        step = residual_sq / curvature
        beta = (
            residual_sq - 2 * step * cross_term + step * step * product_sq
        ) / residual_sq
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * product,
            }
        )
        state = state.withColumn("direction", residual / weight + beta * direction)
