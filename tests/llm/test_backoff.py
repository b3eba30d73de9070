"""Test Stupid Backoff scores against a recursive per-word reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from editlife.llm.backoff import (
    BackoffConfig,
    backoff_scores,
    count_ngrams,
    leave_one_out_scores,
)
from editlife.session import session_settings
from editlife.sources.folders import materialize
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.measuring import measured


def extract_ngrams(text, order):
    words = [None] * (order - 1) + re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").lower()
    )
    return [
        tuple(words[start : start + order]) for start in range(len(words) - order + 1)
    ]


def brute_force_scores(rows, corpus, config, held_out_count):
    ngrams = [
        ngram for _, text in corpus for ngram in extract_ngrams(text, config.order)
    ]
    counts = Counter(
        ngram[start:] for ngram in ngrams for start in range(len(ngram) + 1)
    )
    counts.update(
        {
            (None,) * n: sum(bool(extract_ngrams(text, 2)) for _, text in corpus)
            for n in range(1, config.order)
        }
    )

    def score_ngram(ngram):
        if not ngram:
            return 0, 1 / max(counts[()] - held_out_count, 1)
        if counts[ngram] > held_out_count:
            return 0, (counts[ngram] - held_out_count) / (
                counts[ngram[:-1]] - held_out_count
            )
        n_backoffs, score = score_ngram(ngram[1:])
        return n_backoffs + 1, config.factor * score

    for doc_id, text in rows:
        scores = [score_ngram(ngram) for ngram in extract_ngrams(text, config.order)]
        yield doc_id, len(scores), sum(n_backoffs for n_backoffs, _ in scores), sum(
            math.log10(score) for _, score in scores
        )


def assert_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:3]))
        for rows in (actual.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.log10_score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-5, abs=1e-5
    )
    for row in actual:
        assert row.perplexity == (
            pytest.approx(10 ** (-row.log10_score / row.n_words))
            if row.n_words
            else None
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (n, f"{generate_text(rng, n % 30, 12)} Of the {generate_text(rng, 5)}")
        for n in range(150)
    ] + make_edge_case_rows()


def test_leave_one_out_scores_match_brute_force(spark, corpus):
    config = BackoffConfig(shards=2)
    assert_scores(
        leave_one_out_scores(create_corpus_df(spark, corpus), config),
        brute_force_scores(corpus, corpus, config, 1),
    )


def test_four_gram_model_scores_new_texts(spark, corpus):
    config = BackoffConfig(order=4, factor=0.25, shards=1)
    rng = random.Random(2)
    rows = [
        (n, f"{generate_text(rng, 20, 14)} of THE unheard") for n in range(30)
    ] + corpus[:5]
    model = count_ngrams(create_corpus_df(spark, corpus), config)
    assert_scores(
        backoff_scores(create_corpus_df(spark, rows), model),
        brute_force_scores(rows, corpus, config, 0),
    )


def test_score_matches_hand_computed_value(spark):
    model = count_ngrams(
        create_corpus_df(spark, [(1, "a b c"), (2, "a c")]),
        BackoffConfig(order=2, shards=1),
    )
    expected_score = math.log10(2 / 2 * 1 / 2 * (0.4 * 2 / 5) * (0.4 * 0.4 / 5))
    assert_scores(
        backoff_scores(create_corpus_df(spark, [(7, "a b a z")]), model),
        [(7, 4, 3, expected_score)],
    )


def test_ngrams_are_not_shuffled_as_individual_rows(spark):
    rng = random.Random(3)
    config = BackoffConfig(shards=2)
    rows = [(n, generate_text(rng, 1000)) for n in range(40)]
    with measured(spark) as metrics:
        scores_df = leave_one_out_scores(create_corpus_df(spark, rows), config)
    assert_scores(scores_df, brute_force_scores(rows, rows, config, 1))
    assert metrics.rows_shuffled < 4000


def test_scoring_does_not_shuffle_the_model(spark):
    rng = random.Random(4)
    config = BackoffConfig(shards=3)
    rows = [(n, generate_text(rng, 1000)) for n in range(40)]
    with measured(spark) as counting_metrics:
        model = count_ngrams(create_corpus_df(spark, rows), config)
    with measured(spark) as scoring_metrics:
        scores_df = backoff_scores(create_corpus_df(spark, rows[:1]), model)
    assert_scores(scores_df, brute_force_scores(rows[:1], rows, config, 0))
    assert scoring_metrics.bytes_shuffled < 0.1 * counting_metrics.bytes_shuffled


def test_scoring_shuffles_each_hash_once(spark):
    rng = random.Random(5)
    config = BackoffConfig(shards=1)
    # Use unique random words so that shuffle compression cannot shrink their hashes.
    rows = [
        (n, " ".join(rng.randbytes(8).hex() for _ in range(1000))) for n in range(20)
    ]
    docs_df = materialize(create_corpus_df(spark, rows))
    model = count_ngrams(docs_df, config)
    with measured(spark) as metrics:
        backoff_scores(docs_df, model)
    assert metrics.bytes_shuffled < 1.2 * 8 * config.order * model.n_words


def test_null_empty_and_duplicate_rows_in_separate_partitions(spark, monkeypatch):
    monkeypatch.setattr("editlife.llm.backoff._PART_WORDS", 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a b"),
        (None, None),
        *[(4, "a b c")] * 2,
    ]
    config = BackoffConfig(shards=2)
    tables_before = spark.catalog.listTables()
    assert_scores(
        leave_one_out_scores(create_corpus_df(spark, rows), config),
        brute_force_scores(rows, rows, config, 1),
    )
    assert spark.catalog.listTables() == tables_before


def test_many_buckets_and_partitions_spanning_arrow_batches(spark, corpus, monkeypatch):
    monkeypatch.setattr("editlife.llm.backoff._PART_WORDS", 60)
    monkeypatch.setattr("editlife.llm.ngram_counts._NGRAMS_AT_ONCE", 50)
    config = BackoffConfig(shards=1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_scores(
            leave_one_out_scores(create_corpus_df(spark, corpus), config),
            brute_force_scores(corpus, corpus, config, 1),
        )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        leave_one_out_scores(
            create_corpus_df(spark, []), BackoffConfig(order=2, shards=1)
        ).collect()
        == []
    )
