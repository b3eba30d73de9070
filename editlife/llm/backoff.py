"""Language model scoring with stupid backoff (Brants et al., 2007), implemented as joins to n-gram count tables.

A word's score is the relative frequency of the longest known n-gram ending in that word, multiplied by a constant
backoff factor for each context word dropped.

Documents are stored in chunks of bounded size, identified by ``part``. Each chunk's distinct n-grams are joined to
the hash-partitioned count tables, and the counts are regrouped by chunk. Each word then uses its longest matching
n-gram. An n-gram's context is the (n-1)-gram ending at the previous word, so context counts need no extra join.
Chunks are assigned round-robin to shards, which are joined sequentially so that only one shard's shuffle files are
on disk at a time. Documents and count tables are bucketed on their join keys, so neither is shuffled.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.llm.batches import to_binary_array, slice_bounds
from editlife.llm.corpus import field_ddl, shuffle_cleanup_scope, union_all
from editlife.llm.expressions import text_or_empty, split_words
from editlife.llm.ngram_counts import (
    BucketedCounts,
    resolve_counts,
    first_word_offsets,
    gram_hashes,
    ngram_counts,
    unpack_binaries,
)
from editlife.sources.folders import materialize, materialize_with_aggregates, release

# Log scores are fixed-point integers, so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

# Approximate number of words per scoring chunk.
_PART_WORDS = 500_000


@dataclass(frozen=True)
class BackoffConfig:
    """Settings for stupid backoff scoring.

    ``order`` is the maximum n-gram length in lowercased words, and ``factor`` is the multiplier per backoff step.
    More ``shards`` means more passes but less disk usage, and does not affect the result.
    """

    order: int = 3
    factor: float = 0.4
    shards: int = 9

    def __post_init__(self) -> None:
        if self.order < 2 or self.shards < 1 or not 0 < self.factor <= 1:
            raise ValueError(
                "order must be 2 or more, shards 1 or more, and factor above 0 and at most 1"
            )


@dataclass(frozen=True)
class NgramModel:
    """Count tables (``gram``, ``count``) keyed by n-gram length, plus the total word count."""

    backoff: BackoffConfig
    tables: Mapping[int, DataFrame]
    n_words: int


def count_ngrams(
    corpus: DataFrame, config: BackoffConfig = BackoffConfig()
) -> NgramModel:
    """Build an n-gram model from ``corpus``. Duplicate rows are all counted; empty input gives an empty model."""
    with shuffle_cleanup_scope(corpus.sparkSession):
        hashed_docs, n_words = _materialize_word_hashes(corpus, shards=1)
        model = _build_model(hashed_docs, n_words, config, left_out=0)
    release(hashed_docs)
    return model


def backoff_scores(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    An out-of-vocabulary word backs off one extra step, to a frequency of ``1 / model.n_words``. Null or empty text
    has zero words, a log score of 0 and a null perplexity. Rows with null or duplicate IDs are scored independently,
    and empty input returns no rows. Scores are not probabilities, so perplexities are only comparable within a model.
    """
    with shuffle_cleanup_scope(docs.sparkSession):
        hashed_docs, n_words = _materialize_word_hashes(docs, model.backoff.shards)
        return _score_shards(
            hashed_docs,
            BucketedCounts(model.tables, n_words // model.backoff.shards),
            model,
        )


def leave_one_out_scores(
    docs: DataFrame, config: BackoffConfig = BackoffConfig()
) -> DataFrame:
    """Compute ``backoff_scores`` for a corpus under its own model, excluding the scored occurrence from the counts.

    Without the exclusion every n-gram would be known, and gibberish would look the most predictable and score best.
    """
    with shuffle_cleanup_scope(docs.sparkSession):
        hashed_docs, n_words = _materialize_word_hashes(docs, config.shards)
        model = _build_model(hashed_docs, n_words, config, left_out=1)
        counts = BucketedCounts(model.tables, n_words // config.shards)
        release(*model.tables.values())
        return _score_shards(hashed_docs, counts, model)


def _materialize_word_hashes(docs: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """Materialize ``doc_id``, ``part``, ``shard`` and packed word hashes (``words``) for each document.

    Returns the materialized DataFrame and the total word count.
    """

    def pack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_counter = count(TaskContext.get().partitionId())
        for batch in batches:
            for start, length in slice_bounds(
                batch["words"].value_lengths().to_numpy(), _PART_WORDS
            ):
                doc_ids, row_ids, words = batch.slice(start, length).columns
                offsets = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "part": pa.repeat(row_ids[0], length),
                        "words": to_binary_array(words.flatten().to_numpy(), offsets),
                        "shard": pa.repeat(next(shard_counter) % shards, length),
                    }
                )

    word_hashes = F.transform(
        split_words(F.lower(text_or_empty())), lambda word: F.xxhash64(word)
    )
    hashed_docs = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        word_hashes.alias("words"),
    )
    packed_docs = hashed_docs.mapInArrow(
        pack_hashes,
        f"{field_ddl(hashed_docs, 'doc_id')}, part long, words binary, shard long",
    )
    materialized_docs, (n_bytes,) = materialize_with_aggregates(
        packed_docs,
        F.sum(F.length("words")),
        folder_columns=["shard"],
        bucket_by=["part"],
    )
    return materialized_docs, (n_bytes or 0) // 8


def _build_model(
    hashed_docs: DataFrame, n_words: int, config: BackoffConfig, left_out: int
) -> NgramModel:
    def build_count_table(length: int) -> DataFrame:
        counts = ngram_counts(hashed_docs, length, n_words).withColumn(
            "count", F.col("count") - left_out
        )
        return counts.filter(F.col("count") > 0)

    tables = {
        length: materialize(build_count_table(length))
        for length in range(config.order, 0, -1)
    }
    return NgramModel(config, tables, max(n_words - left_out, 1))


def _score_shards(
    hashed_docs: DataFrame, counts: BucketedCounts, model: NgramModel
) -> DataFrame:
    """Score the materialized ``hashed_docs`` one shard at a time, then release them and the bucketed ``counts``."""
    shards = (
        hashed_docs.filter(F.col("shard") == shard)
        for shard in range(model.backoff.shards)
    )
    shard_scores = [
        materialize(_sum_log_scores(shard, counts.of_parts(shard), model))
        for shard in shards
    ]
    doc_scores = materialize(union_all(shard_scores))
    counts.release()
    release(hashed_docs, *shard_scores)
    log_score = F.col("score") / _FIXED_POINT_SCALE + F.col("n_backoffs") * math.log10(
        model.backoff.factor
    )
    perplexity = F.pow(10.0, F.try_divide(-log_score, "n_words")).alias("perplexity")
    return doc_scores.select(
        "doc_id", "n_words", "n_backoffs", log_score.alias("log10_score"), perplexity
    )


def _sum_log_scores(
    hashed_docs: DataFrame, counts: DataFrame, model: NgramModel
) -> DataFrame:
    """Return each document's ``n_words``, ``n_backoffs`` and fixed-point log ``score`` before the backoff penalty."""
    order = model.backoff.order
    log_total_words = round(math.log10(model.n_words) * _FIXED_POINT_SCALE)

    def score_chunk(chunk: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        words, offsets = unpack_binaries(chunk["words"])
        doc_starts = first_word_offsets(offsets)
        log_context_counts = np.full(len(words), log_total_words)
        backoffs, scores = np.full(len(words), order), -log_context_counts
        for length in range(1, order + 1):
            gram_counts = resolve_counts(
                gram_hashes(words, offsets, length), length, chunk_counts
            )
            log_counts, log_start_counts = np.split(
                np.rint(
                    np.log10(np.maximum(gram_counts, 1)) * _FIXED_POINT_SCALE
                ).astype(np.int64),
                [len(words)],
            )
            is_seen = gram_counts[: len(words)] > 0
            backoffs, scores = np.where(is_seen, order - length, backoffs), np.where(
                is_seen, log_counts - log_context_counts, scores
            )
            log_context_counts = np.roll(log_counts, 1)
            log_context_counts[doc_starts] = log_start_counts
        backoffs, scores = (
            np.diff(np.append(0, np.cumsum(values))[offsets])
            for values in (backoffs, scores)
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "n_backoffs": backoffs,
                "score": scores,
            }
        )

    cogrouped = (
        hashed_docs.drop("shard").groupBy("part").cogroup(counts.groupBy("part"))
    )
    return cogrouped.applyInArrow(
        score_chunk,
        f"{field_ddl(hashed_docs, 'doc_id')}, n_words long, n_backoffs long, score long",
    )
