"""Key lookups that avoid shuffling, or even reading, non-matching rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.operators.groups import Groups
from editlife.sources.folders import materialize_with_aggregates

# Row limit for broadcasting a narrow table (a few short values per row).
MAX_BROADCAST_ROWS = 1_000_000

# The Bloom filter has one 64-bit word per _KEYS_PER_WORD keys, capped at MAX_BROADCAST_ROWS words.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3

# Above this many keys per word, the filter is saturated and most rows would pass it anyway.
_SATURATION_KEYS_PER_WORD = 48

# ``Spans.covering`` collects at most _MAX_STRETCHES value ranges and merges them into at most _MAX_SPANS spans.
_MAX_STRETCHES, _MAX_SPANS = 65_536, 48


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, so that joins broadcast it if it is small and shuffle it otherwise."""
    materialized, (row_count,) = materialize_with_aggregates(rows, F.count("*"))
    return (
        F.broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized
    )


def join_narrow(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join a narrow ``lookup`` to ``rows``, broadcasting it if its row count allows and using ``Groups.join`` if not."""
    materialized, (row_count,) = materialize_with_aggregates(lookup, F.count("*"))
    if row_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(materialized), list(keys), how)
    return Groups.measure(rows, *keys).join(rows, materialized, how, spread_by)


class KeySet:
    """A narrow table of keys for filtering rows that are too expensive to shuffle.

    Small key sets are broadcast. Larger ones broadcast a size-bounded Bloom filter and join only the rows that pass it.
    """

    def __init__(self, keys: DataFrame):
        self._keys, (self._size,) = materialize_with_aggregates(keys, F.count("*"))
        self._can_filter = self._size <= _SATURATION_KEYS_PER_WORD * MAX_BROADCAST_ROWS

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` that match a key, without shuffling them. The result may include false positives."""
        if self._size <= MAX_BROADCAST_ROWS:
            return rows.join(F.broadcast(self._keys), self._keys.columns, "semi")
        return self._filtered(rows, passing=True) if self._can_filter else rows

    def others(self, rows: DataFrame) -> DataFrame:
        """Return exactly the ``rows`` that match no key (an anti join)."""
        key_columns = self._keys.columns
        if self._size <= MAX_BROADCAST_ROWS:
            return rows.join(F.broadcast(self._keys), key_columns, "anti")
        false_positives = self.candidates(rows).join(self._keys, key_columns, "anti")
        return (
            self._filtered(rows, passing=False).unionByName(false_positives)
            if self._can_filter
            else false_positives
        )

    def _filtered(self, rows: DataFrame, passing: bool) -> DataFrame:
        key_hash = F.xxhash64(*self._keys.columns)
        word_index = F.pmod(
            key_hash, F.lit(min(self._size // _KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS))
        )
        mask = F.lit(0).cast("long")
        for seed in range(_BITS_PER_KEY):
            mask = mask.bitwiseOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(seed))
                )
            )
        bloom_filter = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        joined = rows.withColumn("_word", word_index).join(
            F.broadcast(bloom_filter), "_word", "left"
        )
        return joined.filter(
            F.col("_bits").bitwiseAND(mask).eqNullSafe(mask) == passing
        ).select(*rows.columns)


@dataclass(frozen=True)
class Spans:
    """A small set of closed integer ranges. Filtering sorted Parquet files on them skips non-matching pages."""

    bounds: Sequence[tuple[int, int]]

    @classmethod
    def covering(
        cls, rows: DataFrame, start_col: str, end_col: str | None = None
    ) -> "Spans":
        """Build spans that cover every non-null ``start_col`` value, or every range from it to ``end_col``."""
        ranges = rows.select(
            F.col(start_col).alias("low"), F.col(end_col or start_col).alias("high")
        ).dropna()
        collected = ranges.distinct().limit(_MAX_STRETCHES + 1).toArrow()
        if len(collected) > _MAX_STRETCHES:
            min_low, max_low = ranges.agg(F.min("low"), F.max("low")).first()
            bucket = F.floor(F.col("low") / ((max_low - min_low) / _MAX_STRETCHES + 1))
            collected = (
                ranges.groupBy(bucket)
                .agg(F.min("low").alias("low"), F.max("high").alias("high"))
                .toArrow()
            )
        if not len(collected):
            return cls([])
        collected = collected.sort_by("low")
        lows = collected["low"].to_numpy()
        highs = np.maximum.accumulate(collected["high"].to_numpy())
        gaps = np.flatnonzero(lows[1:] > highs[:-1])
        widest_gaps = np.sort(
            gaps[_select_gaps_to_skip(lows[gaps + 1].astype(float) - highs[gaps])]
        )
        return cls(
            list(
                zip(
                    lows[[0, *widest_gaps + 1]].tolist(),
                    highs[[*widest_gaps, -1]].tolist(),
                )
            )
        )

    def widened(self, margin: int) -> "Spans":
        return Spans([(low - margin, high + margin) for low, high in self.bounds])

    def meet(self, start_col: str, end_col: str | None = None) -> Column:
        """Return a predicate for whether ``start_col``, or the range from it to ``end_col``, overlaps any span."""
        predicates = (
            f"(`{end_col or start_col}` >= {low}L AND `{start_col}` <= {high}L)"
            for low, high in self.bounds
        )
        return F.expr(" OR ".join(predicates) or "false")


def _select_gaps_to_skip(widths: np.ndarray) -> np.ndarray:
    """Return the indices of the widest gaps, down to the narrowest one worth skipping.

    A gap is worth skipping if it is at least ``1 / _MAX_SPANS`` of the total width of itself and all narrower gaps.
    Each span adds a predicate to every row read, so skipping one of many similar gaps costs more than it saves.
    """
    order = np.argsort(widths)
    is_wide = widths[order] * _MAX_SPANS >= np.cumsum(widths[order])
    return order[1 - _MAX_SPANS :][np.logical_or.accumulate(is_wide[1 - _MAX_SPANS :])]
