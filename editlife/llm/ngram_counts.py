"""N-gram count tables, with each n-gram represented by a 64-bit hash of its word hashes.

Most long n-grams occur only once, so map-side aggregation saves little, and one row per n-gram would cost several
times the size of the data. Each task therefore counts its n-grams locally and shuffles one packed row per hash bucket.
Joins against the count tables use the same packed format.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from editlife.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    run_starts,
    fibonacci_hash,
)
from editlife.llm.corpus import union_all
from editlife.sources.folders import materialize, release

# Padding for positions before a text's first word. An n-gram consisting only of padding also has this hash.
START_HASH = 0

# Approximate number of n-grams counted per batch, both before and after the shuffle.
_NGRAMS_AT_ONCE = 1_000_000

_PACKED_SCHEMA = "length int, bucket long, grams binary"


def ngram_counts(texts: DataFrame, length: int, n_words: int) -> DataFrame:
    """Return ``gram`` and ``count`` for the n-grams ending at each of the ``n_words`` hashes packed in ``words``.

    The padding n-gram before each text's first word is also counted, so that every context has a count.
    """
    bucket_bits = _bucket_bits(n_words)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words", 8 * _NGRAMS_AT_ONCE):
            grams = np.sort(gram_hashes(*unpack_binaries(batch["words"]), length))
            starts = run_starts(grams)
            grams, counts = grams[starts], np.diff(starts, append=len(grams)).astype(
                np.uint32
            )
            yield pa.record_batch(_pack_buckets(bucket_bits, grams, counts=counts))

    def merge_counts(bucket: pa.Table) -> pa.Table:
        grams = unpack_binaries(bucket["grams"])[0]
        counts = unpack_binaries(bucket["counts"], np.uint32)[0]
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        starts = run_starts(grams)
        return pa.table(
            {
                "gram": grams[starts],
                "count": np.add.reduceat(counts, starts, dtype=np.int64),
            }
        )

    partial_counts = texts.select("words").mapInArrow(
        compute_partial_counts, "bucket long, grams binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "gram long, count long"
    )


class BucketedCounts:
    """Count ``tables`` keyed by n-gram length, hash-bucketed for joins against about ``n_words`` words at a time."""

    def __init__(self, tables: Mapping[int, DataFrame], n_words: int):
        self._bits = {
            length: _bucket_bits(table.count() + n_words)
            for length, table in tables.items()
        }
        packed = union_all(
            _packed(tables[length], length, bucket_bits)
            for length, bucket_bits in self._bits.items()
        )
        self._buckets = materialize(packed, bucket_by=["length", "bucket"])

    def of_parts(self, texts: DataFrame) -> DataFrame:
        """Look up the n-gram ``counts`` for ``texts``, returning one row per ``part``, ``length`` and ``bucket``.

        N-grams are deduplicated within each part so that hot keys do not skew their buckets. Counts are returned in
        hash order, with 0 for unknown n-grams, so the hashes need not be shuffled back; see ``resolve_counts``.
        """
        bits_by_length = self._bits

        def build_requests(part: pa.Table) -> pa.Table:
            words, offsets = unpack_binaries(part["words"])
            requests = pa.Table.from_batches(
                _to_record_batch(
                    length,
                    _pack_buckets(
                        bucket_bits, _sorted_unique(gram_hashes(words, offsets, length))
                    ),
                )
                for length, bucket_bits in bits_by_length.items()
            )
            return requests.append_column(
                "part", pa.repeat(part["part"][0], len(requests))
            )

        def lookup_in_bucket(requests: pa.Table, bucket: pa.Table) -> pa.Table:
            grams, offsets = unpack_binaries(requests["grams"])
            return requests.drop_columns("grams").append_column(
                "counts", to_binary_array(lookup_counts(grams, bucket), offsets)
            )

        requests_df = (
            texts.select("part", "words")
            .groupBy("part")
            .applyInArrow(build_requests, f"{_PACKED_SCHEMA}, part long")
        )
        cogrouped = requests_df.groupBy("length", "bucket").cogroup(
            self._buckets.groupBy("length", "bucket")
        )
        return cogrouped.applyInArrow(
            lookup_in_bucket, "length int, bucket long, part long, counts binary"
        )

    def release(self) -> None:
        release(self._buckets)


def resolve_counts(
    grams: np.ndarray, length: int, lookup_results: pa.Table
) -> np.ndarray:
    """Map ``grams``, all of one part's n-grams of ``length``, to their counts using that part's ``of_parts`` rows."""
    sorted_results = lookup_results.filter(
        pc.equal(lookup_results["length"], length)
    ).sort_by("bucket")
    counts = unpack_binaries(sorted_results["counts"])[0]
    nonzero_idx = np.flatnonzero(counts)
    return _search_counts(
        grams.view(np.uint64),
        _sorted_unique(grams)[nonzero_idx].view(np.uint64),
        counts[nonzero_idx],
    )


def _sorted_unique(grams: np.ndarray) -> np.ndarray:
    sorted_grams = np.sort(grams)
    return sorted_grams[run_starts(sorted_grams)]


def lookup_counts(grams: np.ndarray, count_table: pa.Table) -> np.ndarray:
    """Look up each n-gram in the packed ``grams`` and ``counts`` columns of ``count_table``, returning 0 if missing.

    The low bits of a hash select a hash table slot. Keys evicted by a collision move to a smaller overflow table,
    which is probed only for lookups that miss in a slot with a collision.
    """
    keys = unpack_binaries(count_table["grams"])[0]
    counts = unpack_binaries(count_table["counts"])[0]
    return _search_counts(grams.view(np.uint64), keys.view(np.uint64), counts)


def _search_counts(
    queries: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(keys) or not len(queries):
        return np.zeros(len(queries), np.int64)
    n_slots = 2 << len(keys).bit_length()
    key_slots, query_slots = (
        hashes.view(np.int64) & (n_slots - 1) for hashes in (keys, queries)
    )
    hash_table = np.zeros(n_slots, np.int32)
    has_collision = np.zeros(n_slots, bool)
    hash_table[key_slots] = np.arange(len(keys), dtype=np.int32)
    evicted_idx = np.flatnonzero(keys.take(hash_table.take(key_slots)) != keys)
    has_collision[key_slots[evicted_idx]] = True
    candidate_idx = hash_table.take(query_slots)
    is_found = keys.take(candidate_idx) == queries
    result = counts.take(candidate_idx) * is_found
    retry_idx = np.flatnonzero(has_collision.take(query_slots) & ~is_found)
    result[retry_idx] = _search_counts(
        fibonacci_hash(queries[retry_idx]),
        fibonacci_hash(keys[evicted_idx]),
        counts[evicted_idx],
    )
    return result


def unpack_binaries(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat ``dtype`` array and offsets: each row's start, then the last row's end."""
    data, offsets = flatten_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def gram_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word, followed by one ``START_HASH`` per text that has words.

    Each word hash is rotated left by its distance from the n-gram's last word, and the results are XORed.
    """
    text_starts = first_word_offsets(offsets)
    lagged_words = words.view(np.uint64)
    grams = lagged_words.copy()
    for lag in range(1, length):
        lagged_words = np.roll(lagged_words, 1)
        lagged_words[text_starts] = START_HASH
        grams ^= lagged_words << lag | lagged_words >> (64 - lag)
    return np.append(grams.view(np.int64), np.full(len(text_starts), START_HASH))


def first_word_offsets(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def _bucket_bits(n_grams: int) -> int:
    # A hot n-gram adds only one entry per part to its bucket, so buckets stay balanced.
    return max(math.ceil(n_grams / _NGRAMS_AT_ONCE).bit_length(), 1)


def _pack_buckets(
    bucket_bits: int, grams: np.ndarray, **extra_columns: np.ndarray
) -> dict:
    """Pack sorted ``grams`` and any aligned ``extra_columns`` into a dict of columns with one row per ``bucket``."""
    buckets = grams >> (64 - bucket_bits)
    offsets = np.append(run_starts(buckets), len(grams))
    packed = {
        name: to_binary_array(values, offsets)
        for name, values in {"grams": grams, **extra_columns}.items()
    }
    return {"bucket": buckets[offsets[:-1]], **packed}


def _to_record_batch(length: int, columns: dict) -> pa.RecordBatch:
    return pa.record_batch(
        {"length": np.full(len(columns["bucket"]), length, np.int32), **columns}
    )


def _packed(table: DataFrame, length: int, bucket_bits: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = (column.to_numpy() for column in batch.columns)
            order = np.argsort(grams, kind="stable")
            yield _to_record_batch(
                length,
                _pack_buckets(
                    bucket_bits, grams[order], counts=counts[order].astype(np.int64)
                ),
            )

    return table.select("gram", "count").mapInArrow(
        pack, f"{_PACKED_SCHEMA}, counts binary"
    )
