"""Test that winnowing exactly matches a brute-force comparison of all windows, using synthetic benchmark items."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from editlife.llm import decontamination
from editlife.llm.decontamination import (
    ContaminationRule,
    measure_contamination,
    decontaminate,
    winnow,
)
from editlife.session import session_settings
from editlife.sources.folders import materialize
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_clashing,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words, hits, matched_ids = tokenize(text), set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_window:
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[words[start : start + length]]
        starts = sorted(pos for pos in hits if pos - 1 not in hits)
        ends = sorted(pos + 1 for pos in hits if pos + 1 not in hits)
        is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
        yield doc_id, len(words), len(hits), is_contaminated, sorted(
            matched_ids - {None}
        ), list(zip(starts, ends))


def assert_matches_brute_force(spark, rows, items, rule=ContaminationRule()):
    actual = measure_contamination(
        create_corpus_df(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA), rule
    ).collect()
    assert_same_rows(
        [(*row[:5], list(map(tuple, row.spans))) for row in actual],
        brute_force_contamination(rows, items),
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    items = [(n, generate_text(rng, 30)) for n in range(12)]
    rows = make_edge_case_rows()
    for n in range(120):
        start = rng.randrange(10)
        length = rng.choice([12, 13, 14, 20])
        passage = "; ".join(
            rng.choice(items)[1].split()[start : start + length]
        ).replace("ba", "BA")
        rows.append(
            (
                n,
                f"{generate_text(rng, rng.choice([0, 5, 247, 248]))} {passage} {generate_text(rng, n % 2)}",
            )
        )
    items += [
        (100, items[0][1]),
        items[1],
        (None, make_edge_case_rows()[5][1]),
        (101, None),
        (102, "?!"),
        (103, make_edge_case_rows()[8][1]),
    ]
    return rows, items


def test_injected_passages_and_edge_cases_match_brute_force(spark, planted):
    assert_matches_brute_force(spark, *planted)


@pytest.mark.parametrize(
    "lengths", [[13, 15, 20], [1, 2, 3, 5, 6, 9, 12, 14], [2, 4, 8, 13]]
)
def test_hash_ties_and_short_items_match_brute_force(spark, lengths):
    rng = random.Random(2)
    items = [
        (n, " ".join(rng.choices("ab" if size > 4 else "cde", k=size)))
        for n, size in enumerate(lengths * 3)
    ]
    rows = [
        (n, " ".join(rng.choices("ab" if n % 3 else "abcde", k=n * 3)))
        for n in range(80)
    ]
    rule = ContaminationRule(broadcast_windows=20)
    assert_matches_brute_force(
        spark, [*rows, *items, (99, "a " * 40)], [*items, (99, "a " * 13)], rule
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark, planted):
    rows, items = planted
    clean_rows = [
        with_clashing(row)
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[3]
    ]
    assert 0 < len(clean_rows) < len(rows)
    assert_same_rows(
        decontaminate(
            create_corpus_df(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
        ),
        clean_rows,
    )


def test_empty_tables(spark, planted):
    assert_matches_brute_force(spark, make_edge_case_rows(), [])
    assert_matches_brute_force(spark, [], planted[1])


def test_winnowing_density_is_about_two_ninths(spark):
    words_df = spark.range(1).select(
        F.split(F.lit(generate_text(random.Random(3), 9000)), " ").alias("words")
    )
    assert words_df.select(F.size(winnow(F.col("words"), 6, 13))).first()[
        0
    ] == pytest.approx(2000, rel=0.05)


def test_corpus_is_scanned_once_without_python_udfs(spark, tiny_data, monkeypatch):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{tiny_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plans = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        measure_contamination(docs_df, benchmark_df)
    (plan,) = plans
    plan_above_scan = plan.partition("FileScan")[0]
    assert (
        plan_above_scan.count("translate(") == 1 and "Exchange" not in plan_above_scan
    )
    assert not re.search("Python|Arrow|Pandas", plan)
