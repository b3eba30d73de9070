"""Aggregate and generator functions not built into Spark. All aggregates support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_row_by(order_cols: Sequence[str], payload_cols: Sequence[str] = ()) -> Column:
    """Return the group's first row by ``order_cols`` (nulls last) as a struct that also includes ``payload_cols``."""
    sort_keys = []
    for name in order_cols:
        sort_keys += [F.col(name).isNull().alias(f"lacks_{name}"), F.col(name)]
    return F.min(F.struct(*sort_keys, *payload_cols))


def struct_fields(struct_col: str, field_names: Sequence[str]) -> list[Column]:
    return [F.col(struct_col)[name].alias(name) for name in field_names]


def count_where(condition: Column) -> Column:
    """Count matching rows. Like ``count_if``, but also usable as a streaming aggregate and never null."""
    return F.count(F.when(condition, True))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator regardless of ANSI mode."""
    return F.try_divide(numerator, denominator)


def score_columns(lifetime_col: str = "life") -> list[Column]:
    """Return the sum, mean and count of non-null lifetimes. The mean uses the exact sum, so it is deterministic."""
    return [
        F.sum(lifetime_col).alias("score_sum"),
        safe_divide(F.sum(lifetime_col), F.count(lifetime_col)).alias("score_avg"),
        F.count(lifetime_col).alias("score_count"),
    ]


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``end < start``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that predicate pushdown does not inline it into every downstream filter."""
    return F.explode(F.array(expr))
