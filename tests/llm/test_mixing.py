"""Test data mixing against a per-source reference implementation."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editlife.llm.mixing import (
    MixConfig,
    plan_mix,
    mixed,
    named_weights,
    plain_prose_quality,
    repeating_weights,
)
from editlife.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_clashing,
)
from tests.measuring import measured

CYCLIC_MIX = MixConfig(repeating_weights([1, 2, 3]))


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: index % 3 + 1 for index, name in enumerate(names)}, set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        targets = {
            name: remaining
            * weights[name]
            / sum(weights[n] for n in weights.keys() - capped)
            for name in names
        }
        over_cap = {
            name for name in weights.keys() - capped if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | {name: 3.0 * sizes[name] for name in capped}
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"big": 600, "Z": 300, "a": 3, "ﬁ": 40, "𝒳": 170, "": 25, None: 360}
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated = [
        (n, generate_text(rng, rng.randint(1, 80)), source)
        for n, source in enumerate(sources)
    ]
    return (
        generated
        + [(*row, "big") for row in make_edge_case_rows()]
        + [(8000, None, "no words"), (0, generated[0][1], None)]
    )


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(create_corpus_df(spark, rows), CYCLIC_MIX).collect()


def test_targets_are_capped_and_excess_is_redistributed(rows, plan):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = expected_targets(sizes)
    assert 1 < sum(targets[name] == 3 * sizes[name] for name in sizes) < len(sizes) - 1
    assert_same_rows(
        (row[:5] for row in plan),
        [(n, s, count_words(text), sizes[s], targets[s]) for n, text, s in rows],
    )


def test_full_epochs_plus_sampled_remainder_meet_target(plan):
    for source in {row.source for row in plan} - {"no words"}:
        source_rows = [row for row in plan if row.source == source]
        epochs = math.floor(source_rows[0].target / source_rows[0].source_size)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )
    assert [row.copies for row in plan if row.source == "no words"] == [0]


def test_rows_are_replicated_as_planned_regardless_of_partitioning(spark, rows, plan):
    copies = {(row.doc_id, row.size, row.source): row.copies for row in plan}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        actual_df = mixed(create_corpus_df(spark, rows[::-1]), CYCLIC_MIX)
    assert_same_rows(
        actual_df,
        [
            with_clashing(r)
            for r in rows
            for _ in range(copies[r[0], count_words(r[1]), r[2]])
        ],
    )


def test_output_is_unchanged_when_sources_exceed_broadcast_limit(
    hot_spark, rows, plan, monkeypatch
):
    monkeypatch.setattr("editlife.operators.lookups.MAX_BROADCAST_ROWS", 2)
    actual_df = mixed(create_corpus_df(hot_spark, rows), CYCLIC_MIX).select(
        "doc_id", "source"
    )
    assert_same_rows(
        actual_df, [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    )


def test_text_is_not_shuffled_when_documents_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("editlife.operators.lookups.MAX_BROADCAST_ROWS", 8)
    rng = random.Random(1)
    docs_path = str(tmp_path / "documents")
    # Use random hex digits so that shuffle compression cannot shrink the text.
    create_corpus_df(
        spark, [(n, rng.randbytes(5000).hex(), "abc"[n % 3]) for n in range(300)]
    ).write.parquet(docs_path)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured(spark) as metrics:
        actual = mixed(spark.read.parquet(docs_path), CYCLIC_MIX).collect()
    assert Counter(row.source for row in actual) == {"a": 50, "b": 100, "c": 150}
    assert metrics.bytes_shuffled < 300 * 10_000 / 10


def test_only_documents_near_cutoff_are_shuffled(spark):
    # A single source in which a third of the rows are duplicates of the same document.
    doc_id = F.greatest(F.col("id"), F.lit(20_000)).alias("doc_id")
    docs_df = spark.range(60_000).select(
        doc_id, F.lit("two words").alias("text"), F.lit("web").alias("source")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}), measured(
        spark
    ) as metrics:
        plan = (
            plan_mix(docs_df, MixConfig(named_weights({"web": 1}), budget=1.5))
            .select("doc_id", "copies")
            .collect()
        )
    assert (
        len(plan) == 60_000
        and len(set(plan)) == 40_000
        and {row.copies for row in plan} == {1, 2}
    )
    assert metrics.rows_shuffled < 60_000 / 5


def test_sampling_is_weighted_by_quality(spark):
    docs_df = create_corpus_df(
        spark, [(n, "word", None if n < 9000 else "unnamed") for n in range(10_000)]
    )
    invalid_quality = F.get(
        F.lit([None, math.nan, -1.0, 0.0]), (F.col("doc_id") % 4).cast("int")
    )
    quality = (
        F.when(F.col("doc_id") < 4000, 3.0)
        .when(F.col("doc_id") < 8000, 1.0)
        .otherwise(invalid_quality)
    )
    plan_df = plan_mix(
        docs_df, MixConfig(named_weights({None: 2, "absent": 1}), budget=0.4), quality
    ).filter("copies > 0")
    sample_counts = Counter(row.doc_id // 4000 for row in plan_df.collect())
    assert sample_counts.total() == 4000 and sample_counts.keys() == {0, 1}
    assert math.log(1 - sample_counts[0] / 4000) / math.log(
        1 - sample_counts[1] / 4000
    ) == pytest.approx(3, rel=0.1)


def test_symbols_lower_the_default_quality(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (0, "Plain prose, naïve or not."),
            (1, None),
            (2, "Plain (mostly) prose."),
            (3, "$$$ ###"),
        ],
    )
    scores = [
        row[1]
        for row in sorted(docs_df.select("doc_id", plain_prose_quality()).collect())
    ]
    assert 1 == scores[0] == scores[1] > scores[2] > scores[3] > 0


def test_empty_corpus_returns_no_rows(spark):
    assert plan_mix(create_corpus_df(spark, []), CYCLIC_MIX).collect() == []
    assert mixed(create_corpus_df(spark, []), CYCLIC_MIX).collect() == []
