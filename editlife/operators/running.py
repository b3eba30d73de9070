"""Window calculations over ordered groups, for use with ``Groups.scan``.

Each calculation pairs a standard window expression with the logic needed to evaluate it on a group split into
slices: a partial aggregate per slice, and a way to combine those aggregates into the value carried into each slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

BEFORE, AFTER = -1, 1


@dataclass(frozen=True)
class WindowFrames:
    """Window specs for a given set of partition columns and ascending sort columns."""

    partition: Sequence[str]
    order: Sequence[str]

    @property
    def whole(self) -> WindowSpec:
        return self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def earlier(self) -> WindowSpec:
        return self.forward.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def so_far(self) -> WindowSpec:
        return self.forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def later(self) -> WindowSpec:
        # Reverse the sort: Spark recomputes a shrinking frame for every row, but updates a growing one incrementally.
        descending_window = Window.partitionBy(*self.partition).orderBy(
            *map(F.desc, self.order)
        )
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowCalculation:
    """A calculation that applies ``window`` to ``value`` and can be evaluated slice by slice.

    ``summary`` aggregates a slice's values, given their sort key. ``carry`` combines the summaries into the value of
    a synthetic row on the given ``side`` of the slice, so ``window`` returns the same results as on the whole group.
    """

    value: Column
    window: Callable[[Column, WindowFrames], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowFrames], Column]
    side: int


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _slice_sum(value: Column, _: Column) -> Column:
    return F.sum(value)


def _sum_preceding(value: Column, frames: WindowFrames) -> Column:
    return F.sum(value).over(frames.earlier)


def running_sum(value: Column | str) -> WindowCalculation:
    """Compute the cumulative sum up to and including the current row."""
    return WindowCalculation(
        _column(value),
        lambda v, frames: F.sum(v).over(frames.so_far),
        _slice_sum,
        _sum_preceding,
        BEFORE,
    )


def running_count(condition: Column) -> WindowCalculation:
    """Count the rows matching ``condition`` up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0).cast("long"))


def running_row_number() -> WindowCalculation:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1).cast("long"))


def group_sum(value: Column | str) -> WindowCalculation:
    """Compute the sum over the whole group."""

    def sum_all(v: Column, frames: WindowFrames) -> Column:
        return F.sum(v).over(frames.whole)

    def sum_other_slices(v: Column, frames: WindowFrames) -> Column:
        return sum_all(v, frames) - F.coalesce(v, F.lit(0))

    return WindowCalculation(
        _column(value), sum_all, _slice_sum, sum_other_slices, BEFORE
    )


def group_size() -> WindowCalculation:
    return group_sum(F.lit(1).cast("long"))


def running_min(value: Column | str) -> WindowCalculation:
    """Compute the minimum up to and including the current row."""

    def cumulative_min(v: Column, frames: WindowFrames) -> Column:
        return F.min(v).over(frames.so_far)

    def min_preceding(v: Column, frames: WindowFrames) -> Column:
        return F.min(v).over(frames.earlier)

    return WindowCalculation(
        _column(value), cumulative_min, lambda v, _: F.min(v), min_preceding, BEFORE
    )


def lag_value(value: Column | str) -> WindowCalculation:
    """Get the previous row's value, or null for the first row."""

    def lag(v: Column, frames: WindowFrames) -> Column:
        return F.lag(v).over(frames.forward)

    return WindowCalculation(_column(value), lag, F.max_by, lag, BEFORE)


def lead_value(value: Column | str) -> WindowCalculation:
    """Get the next row's value, or null for the last row."""

    def lead(v: Column, frames: WindowFrames) -> Column:
        return F.lead(v).over(frames.forward)

    return WindowCalculation(_column(value), lead, F.min_by, lead, AFTER)


def previous_non_null(value: Column | str) -> WindowCalculation:
    """Get the last non-null value before the current row."""

    def last_preceding(v: Column, frames: WindowFrames) -> Column:
        return F.last(v, ignorenulls=True).over(frames.earlier)

    return WindowCalculation(
        _column(value),
        last_preceding,
        lambda v, key: F.max_by(v, F.when(v.isNotNull(), key)),
        last_preceding,
        BEFORE,
    )


def next_non_null(value: Column | str) -> WindowCalculation:
    """Get the first non-null value after the current row."""

    def first_following(v: Column, frames: WindowFrames) -> Column:
        return F.last(v, ignorenulls=True).over(frames.later)

    return WindowCalculation(
        _column(value),
        first_following,
        lambda v, key: F.min_by(v, F.when(v.isNotNull(), key)),
        first_following,
        AFTER,
    )
