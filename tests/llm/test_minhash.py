"""Test MinHash fingerprints against a per-bin reference, and their estimates against exact Jaccard similarity."""

import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from editlife.llm import minhash
from editlife.llm.minhash import MinHashConfig, as_hex, compute_fingerprints
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def chained_hash(*parts):
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return to_signed_int64(state)


def reference_signature(text, config, probes):
    minima = {}
    for value in sorted(
        (chained_hash(shingle) & ~1 for shingle in extract_shingles(text)), reverse=True
    ):
        minima[(value + 2**63) * config.bins >> 64] = value
    packed = 0
    for bin_id in range(config.bins):
        bin_bytes = struct.pack("<i", bin_id)
        fallback_bins = sorted(
            minima, key=lambda other: chained_hash(bin_bytes, struct.pack("<i", other))
        )
        candidates = [
            struct.pack("<q", minima[other])
            for other in [bin_id, *probes[bin_id], *fallback_bins]
            if other in minima
        ]
        packed = (
            packed << config.bits
            | chained_hash(*candidates[:1], bin_bytes) % 2**config.bits
        )
    return f"{packed:0{config.bins * config.bits // 4}x}"


@pytest.mark.parametrize(
    "settings",
    [MinHashConfig(), MinHashConfig(bins=64, bits=1), MinHashConfig(bins=16, bits=16)],
    ids=str,
)
def test_edge_case_fingerprints_match_reference(spark, settings):
    probe_cols = [
        F.hash(F.col("id").cast("int"), F.lit(attempt))
        for attempt in range(minhash._DIRECT_PROBES)
    ]
    probes = [
        [value % settings.bins for value in row]
        for row in spark.range(settings.bins).select(*probe_cols).collect()
    ]
    actual_df = compute_fingerprints(
        create_corpus_df(spark, make_edge_case_rows()), settings
    ).select("doc_id", as_hex(F.col("fingerprint")))
    assert_same_rows(
        actual_df,
        [
            (doc_id, reference_signature(text, settings, probes))
            for doc_id, text in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize("bits, largest_spread", [(1, 0.07), (4, 0.04)])
def test_jaccard_estimate_is_unbiased(spark, bits, largest_spread):
    rng = random.Random(1)
    config = MinHashConfig(bits=bits)
    pairs = []
    for length in [12, 40, 300, 1500] * 40:
        prefix = generate_text(rng, rng.randint(length // 2 + 4, length))
        pairs.append(
            (
                f"{prefix} {generate_text(rng, length // 4)}",
                f"{prefix} {generate_text(rng, length // 3)}",
            )
        )
    left, right = (config.fingerprint(F.col(name)) for name in ("left", "right"))
    estimates_df = spark.createDataFrame(pairs, "left string, right string").select(
        config.likeness(left, right)
    )
    exact = [
        len(extract_shingles(a) & extract_shingles(b))
        / len(extract_shingles(a) | extract_shingles(b))
        for a, b in pairs
    ]
    errors = np.array(estimates_df.collect()).ravel() - exact
    assert abs(errors.mean()) < 0.012 and errors.std() < largest_spread


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_short_texts(
    spark,
):
    pairs = [("Same  words", "same words"), (None, " ")] + [
        (f"word{n}", "other" * (n % 2)) for n in range(100)
    ]
    left, right = (
        MinHashConfig().fingerprint(F.col(name)) for name in ("left", "right")
    )
    actual = (
        spark.createDataFrame(pairs, "left string, right string")
        .select(MinHashConfig().likeness(left, right))
        .collect()
    )
    assert actual[:2] == [(1.0,), (1.0,)] and all(
        0 <= similarity < 0.1 for (similarity,) in actual[2:]
    )


def test_fingerprint_plan_has_no_shuffle_or_python_udfs(spark, tiny_data):
    plan = get_executed_plan(
        compute_fingerprints(spark.read.parquet(f"{tiny_data}/documents.parquet"))
    )
    assert (
        not re.search("Exchange|Python|Arrow|Pandas", plan)
        and plan.count("split(") == 1
    )
    assert compute_fingerprints(create_corpus_df(spark, [])).collect() == []


def test_config_rejects_sizes_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHashConfig(bins=100)
