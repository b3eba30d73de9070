"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

A corpus does not fit in one suffix array, so windows of ``min_bytes`` are partitioned into shards by content. The
partition key is the window's anchor: the minimum hash of its short substrings. Identical windows share an anchor, and
adjacent windows usually do too, so each text splits into overlapping segments, one per anchor. Segments whose anchor
occurs only once cannot contain a repeat and are dropped. The rest are deduplicated and searched with one suffix array
per shard.

To handle skew, the segments of an anchor that exceeds the shard size (e.g. one inside a very common line) are
repartitioned by a longer anchor, and finally by the whole window. This keeps shards small regardless of skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.llm.batches import (
    sliding_uint64,
    flatten_bytes,
    split_batches,
    positions_within_groups,
    run_starts,
    fibonacci_hash,
)
from editlife.llm.corpus import (
    document_key,
    field_ddl,
    shuffle_cleanup_scope,
    shuffle_partition_count,
)
from editlife.llm.expressions import once, text_or_empty
from editlife.llm.suffix_arrays import permuted_lcp, suffix_array
from editlife.operators.groups import salted_join
from editlife.sources.folders import materialize, materialize_with_aggregates, release

# Number of windows hashed per block, chosen so that the arrays fit in the CPU cache.
_BLOCK_WINDOWS = 64 * 1024

# Periodic text repeats the same anchor every period. Up to this many periods are merged into one segment.
_MAX_PERIODS_PER_SEGMENT = 16

_SEPARATOR = 0xFF


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length (``min_bytes``) and target shard size (``shard_bytes``, which does not affect results)."""

    min_bytes: int = 200
    shard_bytes: int = 1024 * 1024

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.shard_bytes < 1:
            raise ValueError("min_bytes and shard_bytes must be positive")

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted({max(self.min_bytes * part // 25, 1) for part in (4, 16, 25)})


def remove_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same text or another. All occurrences are removed, including the first. Spans are maximal, with a zero-based
    ``start`` and an exclusive ``end``. They may split a multi-byte character, so ``kept`` is binary. Null and empty
    texts have zero bytes. Duplicate rows and rows with null ids count as ordinary occurrences. Empty input returns
    no rows.
    """
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("data"))
    with shuffle_cleanup_scope(docs.sparkSession):
        ranges = _find_repeated_ranges(
            texts.withColumn("copies", F.lit(1).cast("long")),
            search.anchor_lengths,
            search,
        )
    doc_ranges = ranges.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    )
    with_spans = texts.join(
        doc_ranges.select("key", _merge_ranges(F.col("ranges")).alias("spans")),
        "key",
        "left",
    )
    spans = F.coalesce("spans", F.array())
    kept = once(F.col("data"), lambda data: _bytes_outside_spans(data, spans)).alias(
        "kept"
    )
    return with_spans.select(
        "key.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        kept,
    )


def _find_repeated_ranges(
    texts: DataFrame, anchor_lengths: Sequence[int], search: RepeatSearchConfig
) -> DataFrame:
    """Return ranges (``key``, ``start``, ``end``) covering the repeats in rows of ``key``, ``data`` and ``copies``."""
    anchor_bytes, *longer_lengths = anchor_lengths
    segments = _candidate_segments(texts, anchor_bytes, search.min_bytes)
    distinct_segments = materialize(
        segments.groupBy("segment", "data").agg(
            F.sum("copies").alias("copies"), F.length("data").alias("size")
        )
    )
    anchor_sizes = distinct_segments.groupBy("segment.anchor").agg(
        F.sum("size").alias("load")
    )
    skewed, (n_skewed,) = materialize_with_aggregates(
        anchor_sizes.filter(F.col("load") > search.shard_bytes), F.count("*")
    )

    by_anchor = distinct_segments.select(
        "segment.anchor", F.col("segment").alias("key"), "data", "copies"
    )
    if n_skewed and longer_lengths:
        skewed_repeats = _find_repeated_ranges(
            salted_join(by_anchor, skewed, ["anchor"], "left_semi"),
            longer_lengths,
            search,
        )
        repeats = _search_shards(
            salted_join(by_anchor, skewed, ["anchor"], "left_anti"), search
        ).union(skewed_repeats)
    else:
        repeats = _search_shards(by_anchor, search)

    segment_offsets = segments.select("segment", "key", "offset")
    joined = salted_join(
        segment_offsets, repeats.withColumnRenamed("key", "segment"), ["segment"]
    )
    ranges = materialize(
        joined.select(
            "key", *((F.col("offset") + F.col(c)).alias(c) for c in ("start", "end"))
        )
    )
    release(segments, distinct_segments, skewed)
    return ranges


def _candidate_segments(
    texts: DataFrame, anchor_bytes: int, window_bytes: int
) -> DataFrame:
    """Return segments whose anchor repeats, with their ``segment`` id, ``data``, ``copies``, ``key`` and ``offset``."""

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", 64 * _BLOCK_WINDOWS):
            data, bounds = flatten_bytes(batch["data"])
            block_starts = range(0, len(data) - window_bytes + 1, _BLOCK_WINDOWS)
            blocks = [
                _block_segments(data, bounds, start, anchor_bytes, window_bytes)
                for start in block_starts
            ]
            if blocks:
                row, anchor, offset, size, n_periods = map(np.concatenate, zip(*blocks))
                key = batch["key"].take(row)
                counts = n_periods * batch["copies"].to_numpy()[row]
                yield pa.record_batch(
                    {
                        "key": key,
                        "anchor": anchor,
                        "offset": offset,
                        "size": size,
                        "uses": counts,
                    }
                )

    texts = texts.select("key", "data", "copies")
    schema = (
        f"{field_ddl(texts, 'key')}, anchor long, offset long, size long, uses long"
    )
    anchored = materialize(texts.mapInArrow(split_into_segments, schema))
    repeated_anchors = (
        anchored.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
        .select("anchor")
    )
    candidates = salted_join(
        anchored.drop("uses"), repeated_anchors, ["anchor"], "left_semi"
    ).groupBy("key")
    slices = F.sort_array(F.collect_set(F.struct("offset", "size", "anchor")))
    slices_by_key = materialize(candidates.agg(slices.alias("cuts")))
    release(anchored)

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "cuts",
            lambda span: span.withField(
                "data", F.substr(data, span.offset + 1, span.size)
            ),
        )

    extracted = texts.join(slices_by_key, "key").select(
        "key", "copies", F.inline(once(F.col("data"), extract_segments))
    )
    segment_id = F.struct("anchor", F.xxhash64("data").alias("digest")).alias("segment")
    segments = materialize(
        extracted.select(segment_id, "data", "copies", "key", "offset")
    )
    release(slices_by_key)
    return segments


def _block_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    first: int,
    anchor_bytes: int,
    window_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Return the row, anchor, offset, size and period count of each segment in the block starting at ``first``."""
    block = data[first : first + _BLOCK_WINDOWS + window_bytes - 1]
    hashes = _string_hashes(block, anchor_bytes)
    # Pack each position into the low bits of its hash, so the minimum carries its position and ties go to the leftmost.
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_hashes = _widen_windows(
        packed_hashes, 1, window_bytes - anchor_bytes + 1, np.minimum
    )

    local_bounds = (
        bounds[
            np.searchsorted(bounds, first) : np.searchsorted(
                bounds, first + len(block), "right"
            )
        ]
        - first
    )
    split_points = np.concatenate([local_bounds, local_bounds - window_bytes + 1])
    starts = np.union1d(
        run_starts(min_hashes),
        split_points[(split_points >= 0) & (split_points < len(min_hashes))],
    )
    ends = np.append(starts[1:], len(min_hashes)) + window_bytes - 1
    row = np.searchsorted(bounds, first + starts, "right") - 1
    is_within_row = first + ends <= bounds[row + 1]
    row = row[is_within_row]
    starts = starts[is_within_row]
    ends = ends[is_within_row]
    anchor = hashes[min_hashes[starts] & position_mask].view(np.int64)

    period_idx = positions_within_groups(
        np.diff(run_starts(row, anchor), append=len(row))
    )
    first_periods = np.flatnonzero(period_idx % _MAX_PERIODS_PER_SEGMENT == 0)
    n_periods = np.diff(first_periods, append=len(row))
    offset = first + starts[first_periods] - bounds[row[first_periods]]
    return (
        row[first_periods],
        anchor[first_periods],
        offset,
        ends[first_periods + n_periods - 1] - starts[first_periods],
        n_periods,
    )


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes at each offset."""
    prefix_bytes = min(length, 8)
    words = sliding_uint64(data)[: len(data) - prefix_bytes + 1] & np.uint64(
        256**prefix_bytes - 1
    )
    return fibonacci_hash(
        _widen_windows(
            words,
            prefix_bytes,
            length,
            lambda left, right: fibonacci_hash(left) * np.uint64(3) + right,
        )
    )


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _search_shards(segments: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of each repeat. Expects distinct segments with no skewed anchors."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, search.shard_bytes):
            yield _find_shard_repeats(shard, search.min_bytes)

    # Set the partition count explicitly because the stage after the shuffle is CPU-heavy for its input size.
    partitioned = segments.repartition(
        shuffle_partition_count(segments.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        find_repeats, f"{field_ddl(segments, 'key')}, start long, end long"
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by anchor into shards, keeping all rows with the same anchor together."""
    buffered: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "data", shard_bytes):
        split_idx = (
            int(
                np.searchsorted(
                    batch["anchor"].to_numpy(),
                    buffered[-1]["anchor"][-1].as_py(),
                    "right",
                )
            )
            if buffered
            else 0
        )
        if buffered and split_idx < len(batch):
            yield pa.concat_batches([*buffered, batch[:split_idx]])
            buffered = [batch[split_idx:]]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _find_shard_repeats(shard: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Find a shard's repeats from adjacent suffix array entries that share a prefix of at least ``window_bytes``."""
    data, bounds = flatten_bytes(shard["data"])
    data = np.insert(data, bounds[1:], _SEPARATOR)
    bounds = bounds + np.arange(len(bounds))
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp(data, suffixes) < window_bytes).take(suffixes)
    )

    # Weight each window by its segment's copy count, capped at 2. Windows that cross a segment boundary get weight 0.
    run_lengths = np.column_stack(
        [np.diff(bounds) - window_bytes, np.full(len(shard), window_bytes)]
    ).ravel()
    copies = np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8)
    weights = np.repeat(
        np.column_stack([copies, np.zeros_like(copies)]).ravel(), run_lengths
    ).take(suffixes)
    group_sizes = np.diff(group_starts, append=len(data))
    group_weights = np.diff(
        np.cumsum(weights, dtype=np.int32)[group_starts + group_sizes - 1], prepend=0
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes[np.repeat(group_weights > 1, group_sizes) & (weights > 0)]] = (
        True
    )

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    row = np.searchsorted(bounds, edges[::2], "right") - 1
    start = edges[::2] - bounds[row]
    end = edges[1::2] + window_bytes - 1 - bounds[row]
    return pa.record_batch({"key": shard["key"].take(row), "start": start, "end": end})


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. With starts and ends each sorted, a gap is an end before the next start."""

    def merge(starts: Column, ends: Column) -> Column:
        span_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        span_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            span_starts,
            span_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return once(
        ranges["start"],
        lambda starts: once(
            F.sort_array(ranges["end"]), lambda ends: merge(starts, ends)
        ),
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``. Joining them as strings is lossless, even for invalid UTF-8."""

    def extract_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, i)["start"], F.length(data))
        return F.substr(data, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
    ).cast("binary")
