"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window of words is selected as a fingerprint. Identical windows select the
same hash, so every occurrence of a benchmark window shares a fingerprint with it. Each fingerprint match is extended
to the full window and verified by exact word comparison. Only DataFrame functions are used, and the matched windows
are the only corpus text that is shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.llm.corpus import document_key, keyed_rows, union_all
from editlife.llm.expressions import (
    ascii_lower,
    once,
    map_sliding_windows,
    text_or_empty,
    word_count,
    split_words,
)
from editlife.operators.groups import salted_join
from editlife.operators.lookups import KeySet
from editlife.sources.folders import materialize, materialize_with_aggregates

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Each window uses the largest k-gram size that fits. The smaller sizes handle very short benchmark items.
_GRAM_WORDS = (6, 3, 1)

_POSITION_BITS = 2**31 - 1


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching benchmark windows cover at least ``1 / one_in`` of its words.

    A window is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The hashes of about
    ``broadcast_windows`` windows are broadcast at a time; a larger benchmark takes several passes over the corpus.
    """

    window_words: int = 13
    one_in: int = 20
    broadcast_windows: int = 4_000_000

    def is_met(self) -> Column:
        return (F.col("n_hit") > 0) & (F.col("n_hit") * self.one_in >= F.col("n_words"))


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Measure the benchmark overlap of each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` of matching benchmark items,
    and the ``spans`` of matched words as ``start`` (zero-based) and ``end`` (exclusive).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null or empty text has zero words in either input. Items
    with a null ID still match but are omitted from ``item_ids``, and duplicate items are listed once. Each document
    is evaluated on its own text, even if its ID is null or duplicated. An empty benchmark matches nothing, and empty
    ``docs`` returns no rows.
    """
    matches = _find_window_matches(docs, benchmark, rule).drop("n_words")
    word_counts = docs.select(
        document_key(), word_count(text_or_empty(), _SEPARATORS).alias("n_words")
    )
    report = word_counts.join(matches, "key", "left").fillna(0, "n_hit")
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
    )
    return report.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        rule.is_met().alias("contaminated"),
        *array_columns,
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``measure_contamination`` would flag, preserving all columns."""
    contaminated_keys = KeySet(
        _find_window_matches(docs, benchmark, rule).filter(rule.is_met()).select("key")
    )
    return contaminated_keys.others(keyed_rows(docs, document_key())).select("row.*")


def winnow(words: Column, gram_size: int, window_size: int) -> Column:
    """Return the ``fingerprint`` and ``position`` of the minimum-hash k-gram in each sliding window, deduplicated."""

    def select_fingerprints(gram_hashes: Column) -> Column:
        # Pack the position into the low bits so it can be recovered from the minimum, and ties go to the leftmost.
        packed_hashes = F.transform(
            gram_hashes,
            lambda gram_hash, i: gram_hash.bitwiseAND(~_POSITION_BITS).bitwiseOR(i),
        )
        minima = (
            packed_hashes
            if window_size == gram_size
            else map_sliding_windows(
                packed_hashes, window_size - gram_size + 1, F.least
            )
        )
        positions = F.transform(
            F.array_distinct(minima),
            lambda packed: packed.bitwiseAND(_POSITION_BITS).cast("int"),
        )
        return F.transform(
            positions,
            lambda i: F.struct(
                F.get(gram_hashes, i).alias("fingerprint"), i.alias("position")
            ),
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return once(
        map_sliding_windows(word_hashes, gram_size, F.xxhash64), select_fingerprints
    )


def _normalized_words() -> Column:
    return split_words(ascii_lower(text_or_empty()), _SEPARATORS).alias("words")


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for documents with a benchmark match."""
    windows, (n_windows, lengths) = materialize_with_aggregates(
        _benchmark_windows(benchmark, rule.window_words),
        F.count("*"),
        F.collect_set("length"),
    )
    # Map each k-gram size in use to the length of the shortest window that uses it.
    min_window_sizes = {
        _choose_gram_size(length): length
        for length in sorted(lengths or [rule.window_words], reverse=True)
    }
    n_batches = max(1, math.ceil(n_windows / rule.broadcast_windows))
    batch_id = F.pmod(F.xxhash64("window"), F.lit(n_batches))
    candidates = union_all(
        materialize(
            _extend_seed_matches(docs, windows.filter(batch_id == i), min_window_sizes)
        )
        for i in range(n_batches)
    )

    grouped_matches = salted_join(
        candidates, windows.select("window", "item_id"), ["window"]
    ).groupBy("key", "n_words")
    doc_matches = grouped_matches.agg(
        F.collect_set(F.struct("start", "length")).alias("places"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    matched_positions = F.flatten(
        F.transform(
            "places", lambda span: F.sequence(span.start, span.start + span.length - 1)
        )
    )
    doc_coverage = doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(matched_positions))
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return doc_coverage.select(
        "key",
        "n_words",
        n_hit,
        _consecutive_runs(F.col("hit")).alias("spans"),
        "item_ids",
    )


def _choose_gram_size(window_size: int) -> int:
    return next(size for size in _GRAM_WORDS if size <= window_size)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    window_texts = map_sliding_windows(
        _normalized_words(), window_words, lambda *words: F.concat_ws(" ", *words)
    )
    windows = benchmark.select(
        "item_id", F.explode(window_texts).alias("window")
    ).distinct()
    return windows.withColumn("length", F.size(F.split("window", " ")))


def _build_fingerprint_index(
    windows: DataFrame, min_window_sizes: dict[int, int]
) -> DataFrame:
    """Index each benchmark ``fingerprint`` with its window's ``length`` and its ``offset`` within that window.

    Item IDs are omitted, so a phrase shared by thousands of items adds no extra rows.
    """
    seed = F.lit(None)
    for gram_size, window_size in sorted(min_window_sizes.items()):
        first_fingerprint = winnow(F.split("window", " "), gram_size, window_size)[0]
        seed = F.when(F.col("length") >= window_size, first_fingerprint).otherwise(seed)
    index = windows.select("length", F.inline(F.array(seed)))
    return index.withColumnRenamed("position", "offset").distinct()


def _extend_seed_matches(
    docs: DataFrame, windows: DataFrame, min_window_sizes: dict[int, int]
) -> DataFrame:
    """Extend fingerprint matches to candidate windows, keeping those whose hash matches one of ``windows``.

    Both broadcast joins run in one whole-stage codegen stage, so a document's words are not copied per fingerprint.
    """
    words = F.col("words")
    fingerprints = F.concat(
        *(
            winnow(words, gram_size, window_size)
            for gram_size, window_size in min_window_sizes.items()
        )
    )
    fingerprinted_docs = docs.select(document_key(), _normalized_words()).withColumn(
        "fingerprints", fingerprints
    )
    seed_matches = fingerprinted_docs.select(
        "key", words, F.inline_outer("fingerprints")
    ).join(
        F.broadcast(_build_fingerprint_index(windows, min_window_sizes)), "fingerprint"
    )
    start = F.col("position") - F.col("offset")
    window = F.concat_ws(
        " ", F.slice(words, F.greatest(start, F.lit(0)) + 1, F.col("length"))
    ).alias("window")
    candidates = seed_matches.filter(
        (start >= 0) & (start + F.col("length") <= F.size(words))
    ).select(
        "key",
        F.size(words).cast("long").alias("n_words"),
        start.alias("start"),
        "length",
        window,
    )
    benchmark_hashes = F.broadcast(
        windows.select(F.xxhash64("window").alias("known")).distinct()
    )
    return candidates.join(
        benchmark_hashes, F.xxhash64("window") == F.col("known"), "left_semi"
    )


def _consecutive_runs(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal ``[start, end)`` ranges of consecutive values."""
    first_positions = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    last_positions = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
