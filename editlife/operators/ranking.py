"""Ranks, exact quantiles and top-N selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlife.operators.groups import Groups, scan
from editlife.operators.running import (
    lead_value,
    group_size,
    previous_non_null,
    next_non_null,
    running_row_number,
    lag_value,
)
from editlife.sources.folders import materialize

# Up to this rank Spark prunes a ranking window on the map side (spark.sql.optimizer.windowGroupLimitThreshold).
MAX_LEADERS = 1000


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``rows_below``, ``rows_up_to`` (including ties) and ``group_rows``, from which any rank can be derived."""
    df = materialize(df)
    return Groups.measure(df, *keys).split(
        df, lambda subset, groups: with_rank_stats_for_groups(subset, groups, order_by)
    )


def with_rank_stats_for_groups(
    df: DataFrame, groups: Groups, order_by: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``with_rank_counts``, using precomputed group statistics."""
    sort_key = F.struct(*order_by)
    numbered = groups.scan(
        df,
        order_by,
        _place=running_row_number(),
        _before=lag_value(sort_key),
        _after=lead_value(sort_key),
        group_rows=group_size(),
    )
    tie_start = F.when(~sort_key.eqNullSafe(F.col("_before")), F.col("_place"))
    tie_end = F.when(~sort_key.eqNullSafe(F.col("_after")), F.col("_place"))
    with_tie_bounds = groups.scan(
        numbered,
        ["_place"],
        _first=previous_non_null(tie_start),
        _last=next_non_null(tie_end),
    )
    return with_tie_bounds.select(
        *df.columns,
        (F.coalesce(tie_start, "_first") - 1).alias("rows_below"),
        F.coalesce(tie_end, "_last").alias("rows_up_to"),
        "group_rows",
    )


def descending_rank() -> Column:
    """Return 1 plus the number of rows with a greater value. Requires ``with_rank_counts``."""
    return F.col("group_rows") - F.col("rows_up_to") + 1


def midrank_fraction() -> Column:
    """Return the fraction of the group below the row, counting ties as half. Requires ``with_rank_counts``."""
    return (F.col("rows_below") + F.col("rows_up_to")) / (2 * F.col("group_rows"))


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place`` (the ascending, 1-based row number) and ``group_rows``, as required by ``exact_quantile``."""
    return scan(df, keys, order_by, place=running_row_number(), group_rows=group_size())


def exact_quantile(value_col: str, quantile: float) -> Column:
    """Return an aggregate that interpolates the sorted values at offset ``quantile * (group_rows - 1)``.

    Requires ``with_row_numbers``. Unlike ``percentile``, it buffers two values per group instead of all of them.
    """
    offset = quantile * (F.col("group_rows") - 1)
    lower = F.max(F.when(F.col("place") == F.floor(offset) + 1, F.col(value_col)))
    upper = F.max(F.when(F.col("place") == F.ceil(offset) + 1, F.col(value_col)))
    return lower + (upper - lower) * F.max(offset - F.floor(offset))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``place``.

    Each map task keeps only its first ``count`` rows per group before the shuffle, which limits skew from hot keys.
    """
    if not 1 <= count <= MAX_LEADERS:
        raise ValueError(f"count must be between 1 and {MAX_LEADERS}, not {count}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)
