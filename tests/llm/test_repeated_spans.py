"""Test suffix arrays against a naive sort, and span removal against brute-force window counts."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editlife.llm import repeated_spans
from editlife.llm.repeated_spans import RepeatSearchConfig, remove_repeated_spans
from editlife.llm.suffix_arrays import permuted_lcp, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab", b"aab" * 9, b"c" * 20])
).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(repetitive_bytes | st.binary())
def test_suffix_array_and_lcp_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(
        range(len(content)), key=lambda start: content[start:]
    )
    suffixes = [content[start:] for start in order]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, content = b"a", b"ab"
    while len(content) < 4000:
        previous, content = content, content + previous
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    assert suffix_array(np.frombuffer(content, np.uint8)).tolist() == expected


def brute_force_span_removal(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                is_removed[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(text), list(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


def assert_matches_brute_force(spark, rows, config):
    result_rows = remove_repeated_spans(create_corpus_df(spark, rows), config).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_span_removal(rows, config.min_bytes))


def test_injected_repeats_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 300).replace("é", "e")
    long_text = make_edge_case_rows()[4][1]
    rows = [
        (n, f"<{passage[n * 300 : n * 300 + length]}>")
        for n, length in enumerate([199, 200, 201, 200, 200])
    ]
    rows += [
        (10, passage),
        (11, passage[900:1100] + passage[1200:1400]),
        (12, "x" * 200),
        (13, "y" * 201),
    ]
    rows += [
        (14, "again " * 900),
        (15, "-".join([generate_text(rng, 40)] * 2)),
        (16, long_text[50_000:140_000]),
    ]
    rows += [
        (17, f"è{passage[1500:1750]}"[::-1] + "é"),
        (18, f"è{passage[1500:1750]}"[::-1] + "ê"),
    ]
    full_text = generate_text(rng, 35)
    rows += [(20, full_text[:150]), (21, full_text[150:]), (22, full_text)]
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows(), RepeatSearchConfig()
    )


@pytest.mark.parametrize(
    "window, alphabet",
    [(1, "".join(map(chr, range(32, 900)))), (14, "ab")],
    ids=["1", "14"],
)
def test_short_windows_in_random_texts(spark, window, alphabet):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(8 * window))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig(window))


def test_boilerplate_line_does_not_cause_shard_skew(spark, monkeypatch):
    rng = random.Random(3)
    config = RepeatSearchConfig(50, shard_bytes=3000)
    max_anchor_sizes = []
    line = "All rights to this made-up line are reserved"
    rows = [
        (n, f"{generate_text(rng, 6)} {line} {generate_text(rng, 6)}")
        for n in range(300)
    ] + [(300, line * 3)] * 150
    search_shards = repeated_spans._search_shards

    def search_shards_spy(segments_df, *args):
        anchor_sizes_df = segments_df.groupBy("anchor").agg(F.sum(F.length("data")))
        max_anchor_sizes.append(
            max((size for _, size in anchor_sizes_df.collect()), default=0)
        )
        return search_shards(segments_df, *args)

    monkeypatch.setattr(repeated_spans, "_search_shards", search_shards_spy)
    assert_matches_brute_force(spark, rows, config)
    assert len(max_anchor_sizes) == 3 and max(max_anchor_sizes) <= config.shard_bytes


def test_empty_corpus_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], RepeatSearchConfig())
