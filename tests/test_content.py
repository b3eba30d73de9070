"""Test authorship, reverts and removals on synthetic articles with easily verified results."""

import random
import re

import pytest

from editlife.plans.content import authorship, queries, removals, reverts
from editlife.plans.history.edits import EditHistory
from tests.comparing import (
    assert_matches_statement,
    assert_same_rows,
    fetch_statement_rows,
)
from tests.made_up_wiki import to_dataframe, make_linear_page, write_data_folder

FOX = "The quick fox jumps over the fence."
OWL = "An owl sleeps all day in the barn."

EDIT_SCENARIOS = {
    "addition": ([FOX, f"{FOX} {OWL}"], [(0, FOX), (1, OWL)]),
    "move": ([FOX, f"{FOX} {OWL}", f"{OWL}\n{FOX}"], [(1, OWL), (0, FOX)]),
    "blanking and restoration": ([FOX, "", "junk", None, FOX], [(0, FOX)]),
    "restoration inside newer text": ([FOX, OWL, f"{OWL} {FOX}"], [(1, OWL), (0, FOX)]),
    "rewording": (
        [FOX, FOX.replace("quick", "sly")],
        [(0, "The"), (1, "sly"), (0, "fox jumps over the fence.")],
    ),
    "insertion": (
        [FOX, FOX.replace("fence", "old fence")],
        [(0, "The quick fox jumps over the"), (1, "old"), (0, "fence.")],
    ),
    "copy-editing": (["the quick fox jumps over the fence", FOX], [(0, FOX)]),
    "old words in a new sentence": (
        [FOX, f"{FOX} Over a fox flies the owl."],
        [(0, FOX), (1, "Over a fox flies the owl.")],
    ),
    "a common opening": (
        [
            "It is a small town.",
            "It is a small town. It is governed by seven elected wardens.",
        ],
        [(0, "It is a small town."), (1, "It is governed by seven elected wardens.")],
    ),
    "short sentences": (
        ["See also.", "See below. See also."],
        [(1, "See below."), (0, "See also.")],
    ),
    "hidden latest text": (["Word", None], [(0, "Word")]),
    "blank article": ([FOX, " \n"], []),
}


@pytest.fixture(scope="module")
def passages(spark):
    scenario_texts = (texts for texts, _ in EDIT_SCENARIOS.values())
    pages = [
        make_linear_page(
            page_id,
            *(
                (edit_no, f"editor {edit_no}", text)
                for edit_no, text in enumerate(texts)
            ),
        )
        for page_id, texts in enumerate(scenario_texts)
    ]
    return (
        authorship.passage_authors(
            EditHistory(to_dataframe(spark, "page_histories", pages))
        )
        .orderBy("passage_no")
        .collect()
    )


@pytest.mark.parametrize("story", EDIT_SCENARIOS)
def test_passages_are_attributed_to_original_authors(passages, story):
    actual = [
        (row.contributor, row.passage)
        for row in passages
        if row.page_id == list(EDIT_SCENARIOS).index(story)
    ]
    assert actual == [
        (f"editor {edit_no}", passage) for edit_no, passage in EDIT_SCENARIOS[story][1]
    ]


def test_author_totals_count_surviving_words(spark):
    pages = [
        make_linear_page(
            1,
            (100, "ana", FOX),
            (400, "bo", f"{FOX} {OWL}"),
            (500, "cy", ""),
            (600, "di", f"{OWL} {FOX}"),
        ),
        make_linear_page(2, (700, "ana", OWL), (800, None, f"{OWL} {FOX}")),
    ]
    totals_df = authorship.aggregate_author_totals(
        authorship.passage_authors(
            EditHistory(to_dataframe(spark, "page_histories", pages))
        ),
        1000,
    )
    assert_same_rows(
        totals_df, [("ana", 2, 2, 15, (7 * 900 + 8 * 300) / 15), ("bo", 1, 1, 8, 600.0)]
    )


def test_passages_reconstruct_current_text(hot_spark, odd_data):
    edits = {
        (row["page_id"], row["revision_id"]): row
        for row in fetch_statement_rows(odd_data, "known_text_edits")
    }
    actual = {}
    for row in (
        queries.text_authorship(hot_spark, odd_data).orderBy("passage_no").collect()
    ):
        assert row.contributor == edits[row.page_id, row.revision_id]["contributor"]
        actual.setdefault(row.page_id, []).extend(row.passage.split(" "))
    current = {
        row["page_id"]: re.findall(r"[^ \t\r\n]+", row["text"])
        for row in edits.values()
        if row["is_current"]
    }
    assert actual == {page_id: words for page_id, words in current.items() if words}


def test_detects_reverts_across_block_boundaries(spark, odd_data, monkeypatch):
    monkeypatch.setattr(reverts, "_EDITS_PER_BLOCK", reverts.REVERT_LOOKBACK)
    assert_matches_statement(
        queries.revert_rates(spark, odd_data), odd_data, "revert_rates"
    )


def test_nested_removals_are_matched_to_their_repair_revisions(spark):
    lengths = [1000, 200, 10, 99, 100, 499, 0, 500]
    history = EditHistory(
        to_dataframe(
            spark,
            "page_histories",
            [
                make_linear_page(
                    1, *((n, "ana", "x" * size) for n, size in enumerate(lengths))
                )
            ],
        )
    )
    removals_df = removals.mass_removals(history).select(
        "revision_id", "repair_revision_id"
    )
    assert_same_rows(removals_df, [(1002, 1008), (1003, 1005), (1007, 1008)])


def test_mass_removals_match_reference_on_random_text_lengths(hot_spark, tmp_path):
    rng = random.Random(6)
    pages = [
        make_linear_page(
            n,
            *((k, "ana", "x" * int(2 ** rng.uniform(0, 12))) for k in range(300 // n)),
        )
        for n in range(1, 9)
    ]
    data_dir = write_data_folder(tmp_path, {"page_histories": pages})
    assert (
        assert_matches_statement(
            queries.mass_removals(hot_spark, data_dir), data_dir, "mass_removals"
        )
        > 100
    )
