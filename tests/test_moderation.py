"""Tests for rule breaches, verdicts and typical lifetimes, using synthetic edits and verdicts with known results."""

import math
import random
from collections import defaultdict
from unicodedata import normalize

import pytest
from pyspark.sql import functions as F

from editlife.functions.epochs import DAY
from editlife.plans.history.edits import EditHistory
from editlife.plans.history.reliability import score_reliability
from editlife.plans.models.typical import typical_lives
from editlife.plans.moderation import names, patrol, queries, rollback, rules, verdicts
from tests.comparing import assert_same_rows, fetch_statement_rows
from tests.made_up_wiki import to_dataframe, epoch_to_datetime, make_linear_page


def make_reverted_page(page_id, revert_epochs, spoiler="vandal"):
    """Build a page that ``guard`` reverts at each given epoch, one second after an edit by ``spoiler``."""
    edit_revert_pairs = [
        [(epoch - 1, spoiler, f"junk {epoch}"), (epoch, "guard", "sound")]
        for epoch in revert_epochs
    ]
    return make_linear_page(
        page_id, (0, "author", "sound"), *sum(edit_revert_pairs, [])
    )


def test_fourth_revert_within_a_day_breaches_limit(spark):
    within_window = [10, 20, 30, DAY + 9]
    outside_window = [10, 20, 30, DAY + 10]
    pages = [
        make_reverted_page(1, within_window),
        make_reverted_page(2, outside_window),
        make_reverted_page(3, within_window, spoiler="guard"),
    ]
    actual = rules.revert_limit_breaches(
        EditHistory(to_dataframe(spark, "page_histories", pages))
    )
    assert_same_rows(actual, [(1, "guard", 1, 4, DAY + 9, DAY + 9)])


def test_lowest_persistence_band_matches_flagged_contributors(spark, small_data):
    lowest_band = (
        queries.verdicts_by_persistence(spark, small_data)
        .filter(F.col("band") == 1)
        .first()
    )
    flagged = fetch_statement_rows(small_data, "low_persistence_flags")
    assert (lowest_band.contributors, lowest_band.highest_avg) == (
        len(flagged),
        flagged[0]["threshold"],
    )


def test_counts_edits_around_first_bad_verdict(spark):
    decisions = [
        ("ana", 50, False),
        ("ana", 100, True),
        ("ana", 105, True),
        ("bo", 100, True),
        ("cy", 195, True),
    ]
    verdict_rows = [
        {
            "verdict_id": verdict_id,
            "contributor": name,
            "decided_at": epoch_to_datetime(epoch),
            "is_bad": is_bad,
        }
        for verdict_id, (name, epoch, is_bad) in enumerate(decisions)
    ]
    feed_rows = [
        {
            "revision_id": epoch,
            "ns": 0,
            "edited_at": epoch_to_datetime(epoch),
            "contributor": {"ip": None, "username": "ana"},
        }
        for epoch in [89, 90, 90, 100, 109, 110]
    ]
    actual = verdicts.count_edits_around_verdicts(
        to_dataframe(spark, "revision_feed", feed_rows),
        to_dataframe(spark, "moderator_verdicts", verdict_rows),
        span=10,
        end_time=200,
    )
    assert_same_rows(actual, [("ana", 1, 100, 1, 2), ("bo", 3, 100, 0, 0)])


def test_typical_lifetime_intervals_have_expected_coverage(spark):
    rng = random.Random(8)
    true_log_means = {f"editor {i}": rng.gauss(10, 1) for i in range(400)}
    edit_specs = [
        (name, mean)
        for name, mean in true_log_means.items()
        for _ in range(rng.choice([1, 2, 10]))
    ]
    pages = [
        make_linear_page(
            page_id, (0, name), (round(math.expm1(rng.gauss(mean, 1.5))), None)
        )
        for page_id, (name, mean) in enumerate(edit_specs)
    ]
    intervals = typical_lives(
        EditHistory(to_dataframe(spark, "page_histories", pages))
    ).collect()
    covered_count = sum(
        row.low <= math.expm1(true_log_means[row.contributor]) <= row.high
        for row in intervals
    )
    assert 0.92 <= covered_count / len(true_log_means) <= 0.98


def test_confusable_names_match_across_case_and_unicode_forms(spark):
    pairs = [
        ("Νίκος", "ΝΊΚΟΣ"),
        ("Straße", "STRASSE"),
        ("Admin", "Ａdmin"),
        ("Zo\u00eb", "Zoe\u0308"),
    ]
    editors = [*(name for pair in pairs for name in pair), "Zoe", "STRASSE"]
    history = EditHistory(
        to_dataframe(
            spark, "page_histories", [make_linear_page(1, *enumerate(editors))]
        )
    )
    expected = [
        ("ΝΊΚΟΣ", 1, 1, "Νίκος"),
        ("STRASSE", 2, 3, "Straße"),
        ("Ａdmin", 1, 5, "Admin"),
    ]
    assert_same_rows(
        names.confusable_names(history), [*expected, ("Zoe\u0308", 1, 7, "Zo\u00eb")]
    )


@pytest.mark.parametrize(
    "session, data", [("hot_spark", "odd_data"), ("spark", "small_data")]
)
def test_confusable_names_match_reference_implementation(request, session, data):
    spark = request.getfixturevalue(session)
    data = request.getfixturevalue(data)
    epochs_by_contributor = defaultdict(list)
    oldest_by_normalized_name = {}
    expected = []
    for edit in fetch_statement_rows(data, "clean_edits"):
        if edit["is_registered"]:
            epochs_by_contributor[edit["contributor"]].append(edit["start_epoch"])
    for first_epoch, name in sorted(
        (min(epochs), name) for name, epochs in epochs_by_contributor.items()
    ):
        oldest_name = oldest_by_normalized_name.setdefault(
            normalize("NFKD", name).upper(), name
        )
        expected += [
            (name, len(epochs_by_contributor[name]), first_epoch, oldest_name)
        ] * (oldest_name != name)
    assert_same_rows(queries.confusable_names(spark, data), expected)


def test_revert_delays_are_grouped_by_hour_of_reverted_edit(spark):
    def make_single_revert_page(page_id, edit_epoch, delay, reverter="guard"):
        return make_linear_page(
            page_id,
            (0, "ana", "sound"),
            (edit_epoch, "vandal", "junk"),
            (edit_epoch + delay, reverter, "sound"),
        )

    pages = [
        make_single_revert_page(1, 3599, 10),
        make_single_revert_page(2, DAY + 5, 110),
        make_single_revert_page(3, 3600, 7200),
        make_single_revert_page(4, 3600, 1, "vandal"),
    ]
    actual = patrol.revert_delays_by_hour(
        EditHistory(to_dataframe(spark, "page_histories", pages))
    )
    assert_same_rows(actual, [(0, 2, 60.0, 100.0), (1, 1, 7200.0, 7200.0)])


def test_rollback_targets_latest_text_not_written_by_bad_actor(hot_spark):
    decisions = [
        ("vandal", 5, False),
        ("vandal", 5, True),
        ("vandal", 9, None),
        ("bo", 1, True),
        ("bo", 2, False),
    ]
    verdict_rows = [
        {
            "verdict_id": verdict_id,
            "contributor": name,
            "decided_at": epoch_to_datetime(epoch),
            "is_bad": is_bad,
        }
        for verdict_id, (name, epoch, is_bad) in enumerate(decisions)
    ]
    pages = [
        make_linear_page(
            1, (1, "ana", "old"), (2, None, ""), (3, "ana", None), (4, "vandal", "junk")
        ),
        make_linear_page(
            2, (1, "bo", "same"), (2, "vandal", "junk"), (2, "vandal", "same")
        ),
        make_linear_page(3, (1, "ana", None), (2, "vandal", "junk")),
        make_linear_page(4, (1, "vandal", "junk")),
        make_linear_page(5, (1, "ana", "stored")),
        make_linear_page(6, (1, "ana", "sound")),
    ]
    feed_edits = [
        (4002, 50, "bo", "mended"),
        (5001, 70, "ana", "held already"),
        (6002, 101, "vandal", "too late"),
    ]
    feed_rows = [
        {
            "page_id": revision_id // 1000,
            "revision_id": revision_id,
            "ns": 0,
            "edited_at": epoch_to_datetime(epoch),
            "text": text,
        }
        | {"contributor": {"ip": None, "username": name}}
        for revision_id, epoch, name, text in feed_edits
        + 2 * [(5002, 60, "vandal", None)]
    ]
    history = EditHistory(to_dataframe(hot_spark, "page_histories", pages))
    tables = to_dataframe(hot_spark, "revision_feed", feed_rows), to_dataframe(
        hot_spark, "moderator_verdicts", verdict_rows
    )
    expected = [
        (1, 1004, "vandal", "restore", 1002, "", 2),
        (2, 2003, "vandal", "keep", 2001, "same", 2),
        (3, 3002, "vandal", "review", None, None, None),
        (5, 5002, "vandal", "restore", 5001, "stored", 1),
    ]
    assert_same_rows(rollback.rollback_plan(history, *tables, end_time=100), expected)


def test_reliability_is_split_half_rank_correlation(hot_spark):
    lifetimes_by_contributor = {
        "ana": [10, 5],
        "bo": [5, 6, 15],
        "cy": [30, 7],
        "di": [1, 2, 3, 4, 5],
        "once": [9],
        None: [1, 2],
    }
    edits = [
        (100 - lifetime, name)
        for name, lifetimes in lifetimes_by_contributor.items()
        for lifetime in lifetimes
    ]
    pages = to_dataframe(
        hot_spark,
        "page_histories",
        [make_linear_page(page_id, edit) for page_id, edit in enumerate(edits)],
    )
    # Splitting by alternate pages gives ranks (1.5, 1.5, 3) in one half and (1, 2, 3) in the other.
    assert_same_rows(
        score_reliability(EditHistory(pages, dump_time=100)),
        [(2, 3, math.sqrt(3) / 2), (4, 1, None)],
    )
