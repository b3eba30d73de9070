"""Tests for revision lifetimes and contributor scores on a history small enough to verify by hand."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from editlife.defaults import DUMP_TIME, EARLIER_DUMP_TIME
from editlife.functions.epochs import DAY
from editlife.plans.history.edits import EditHistory, read_history, write_clean_edits
from editlife.plans.scoring.incremental import (
    DumpScoreTable,
    RunningScores,
    apply_feed_by_month,
)
from editlife.plans.scoring.lifetimes import join_parents_to_children
from editlife.plans.scoring.revisions import article_revisions
from editlife.plans.scoring.scores import (
    ScoringRules,
    contributor_scores,
    rank_by_total,
    compute_revision_lifetimes,
)
from editlife.reporting import RunReport
from editlife.sources.batch_table import BatchTable
from editlife.sources.commits import VersionedTable
from editlife.sources.tables import read_histories
from tests.comparing import assert_same_rows
from tests.made_up_wiki import to_dataframe, epoch_to_datetime, page, revision

IP_ADDRESS = "192.0.2.1"

PAGES = [
    page(
        1,
        [
            revision(11, 100, "alice"),
            revision(12, 160, parent=11, ip=IP_ADDRESS),
            revision(13, 400, "alice", parent=12),
        ],
    ),
    page(2, [revision(22, 500, "alice", parent=21), revision(21, 500, "bob")]),
    page(3, [revision(31, 50, "bob")], ns=1),
    page(4, None),
    page(5, [revision(51, 1200, "bob")]),
    page(6, [revision(61, None), revision(62, 700, "", parent=61, ip=IP_ADDRESS)]),
    page(7, [revision(71, 300, IP_ADDRESS)]),
]


@pytest.fixture
def pages(spark):
    return to_dataframe(spark, "page_histories", PAGES)


def compute_score_totals(pages, **rules):
    scores = contributor_scores(pages, ScoringRules(1000, **rules)).collect()
    return {
        (row.contributor, row.is_registered): (row.score_sum, row.score_count)
        for row in scores
    }


def test_revision_lifetimes(pages):
    lifetimes = compute_revision_lifetimes(pages, ScoringRules(1000)).select(
        "revision_id", "contributor", "end_epoch", "life"
    )
    assert_same_rows(
        lifetimes,
        [
            (11, "alice", 160, 60),
            (12, IP_ADDRESS, 400, 240),
            (13, "alice", None, 600),
            (21, "bob", 500, 0),
            (22, "alice", None, 500),
            (51, "bob", None, -200),
            (61, None, 700, None),
            (62, IP_ADDRESS, None, 300),
            (71, IP_ADDRESS, None, 700),
        ],
    )


def test_scores_and_ranks(pages):
    assert_same_rows(
        rank_by_total(contributor_scores(pages, ScoringRules(1000))),
        [
            (IP_ADDRESS, False, 1240, 1240 / 3, 3, 1),
            (IP_ADDRESS, True, 1240, 1240 / 3, 3, 1),
            ("alice", True, 1160, 1160 / 3, 3, 3),
            ("bob", True, -200, -100.0, 2, 4),
            (None, False, None, None, 0, None),
        ],
    )


def test_revisions_after_dump_time_can_be_clipped_or_dropped(pages):
    assert compute_score_totals(pages, after_dump="clip")["bob", True] == (0, 2)
    assert compute_score_totals(pages, after_dump="drop")["bob", True] == (0, 1)
    with pytest.raises(ValueError):
        ScoringRules(after_dump="ignore")


def test_splits_by_registration_and_drops_hidden_authors(pages):
    totals = compute_score_totals(
        pages, split_by_registration=True, drop_hidden_authors=True
    )
    assert (totals[IP_ADDRESS, True], totals[IP_ADDRESS, False]) == ((700, 1), (540, 2))
    assert (None, False) not in totals


def test_duplicates_are_counted_unless_dropped(pages):
    duplicated_pages = pages.union(pages)
    assert compute_score_totals(duplicated_pages)["alice", True] == (1160, 6)
    assert compute_score_totals(
        duplicated_pages, drop_repeats=True
    ) == compute_score_totals(pages)


def test_parent_links_match_timestamp_order_on_linear_histories(pages):
    assert compute_score_totals(pages, successor="parent") == compute_score_totals(
        pages
    )
    pairs = join_parents_to_children(article_revisions(pages), 1000).collect()
    assert sorted(row.revision_id for row in pairs) == [11, 12, 21, 61]


def test_lifetimes_sum_to_page_age(spark, odd_data):
    lifetimes = compute_revision_lifetimes(read_histories(spark, odd_data)).dropna(
        subset="start_epoch"
    )
    gaps = lifetimes.groupBy("page_id").agg(
        (F.sum("life") + F.min("start_epoch") - DUMP_TIME).alias("gap")
    )
    assert {row.gap for row in gaps.collect()} == {0}


def test_cleaning_accounts_for_every_revision(spark, pages, tmp_path):
    dirty_pages = to_dataframe(
        spark,
        "page_histories",
        [PAGES[0], page(None, [revision(81, 5)]), page(9, [revision(None, 5)])],
    )
    report = RunReport("test")
    write_clean_edits(
        EditHistory(pages.union(dirty_pages), 1000),
        VersionedTable(spark, str(tmp_path)),
        report,
    )
    expected_drop_counts = {
        "repeat": 3,
        "no page id": 1,
        "no revision id": 1,
        "undated": 1,
        "after the dump": 1,
    }
    assert report.figures == {"edits": 7, "dropped": expected_drop_counts}


def edits(spark, *rows):
    return spark.createDataFrame(
        rows, "page_id long, revision_id long, start_epoch long, contributor string"
    )


def test_late_arriving_edit_shortens_previous_edit_lifetime(spark, tmp_path):
    running_scores = RunningScores(spark, str(tmp_path), end_time=1000)
    running_scores.apply(
        1,
        edits(
            spark,
            (1, 1, 100, None),
            (1, 4, 700, "bob"),
            (2, 9, 0, "eve"),
            (2, 10, 1001, "eve"),
        ),
    )
    running_scores.apply(
        2,
        edits(
            spark,
            (1, 3, 500, "cy"),
            (1, 2, 400, "bob"),
            (1, 0, 50, "di"),
            (1, 4, 700, "bob"),
        ),
    )
    running_scores.apply(2, edits(spark, (1, 5, 900, "the batch number is used up")))
    expected = [
        ("di", 50, 50.0, 1),
        (None, 300, 300.0, 1),
        ("bob", 400, 200.0, 2),
        ("cy", 200, 200.0, 1),
        ("eve", 1000, 1000.0, 1),
    ]
    assert_same_rows(
        RunningScores(spark, str(tmp_path), end_time=1000).scores(), expected
    )


def test_redelivered_edit_with_later_timestamp_is_ignored(spark, tmp_path):
    running_scores = RunningScores(spark, str(tmp_path), end_time=1000)
    running_scores.apply(
        1,
        edits(
            spark,
            (1, 8, 100, "ana"),
            (1, 2, 200, "bo"),
            (1, 3, 300, "cy"),
            (1, 4, 700, "ana"),
        ),
    )
    running_scores.apply(2, edits(spark, (1, 8, 900, "di"), (1, 5, 600, "bo")))
    assert_same_rows(
        running_scores.scores().select("contributor", "score_sum"),
        [("ana", 400), ("bo", 200), ("cy", 300)],
    )


def test_running_scores_reject_changed_end_time(spark, tmp_path):
    RunningScores(spark, str(tmp_path), end_time=1000)
    with pytest.raises(ValueError, match="begun with end_time 1000"):
        RunningScores(spark, str(tmp_path), end_time=2000)


def test_recovers_from_interruption_between_edit_and_score_commits(
    spark, tmp_path, monkeypatch
):
    batch = edits(spark, (1, 1, 100, "ana"), (1, 2, 400, "bob"))
    original_merge = BatchTable.merge

    def merge_then_interrupt(table, *args):
        original_merge(table, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchTable, "merge", merge_then_interrupt)
        RunningScores(spark, str(tmp_path), 1000).apply(1, batch)
    resumed = RunningScores(spark, str(tmp_path), 1000)
    assert resumed.applied_batches() == []
    resumed.apply(1, batch)
    assert_same_rows(resumed.scores(), [("ana", 300, 300.0, 1), ("bob", 600, 600.0, 1)])


def test_reprocesses_month_with_new_rows_after_interruption(
    spark, tmp_path, monkeypatch
):
    history = EditHistory(
        to_dataframe(spark, "page_histories", [page(1, [revision(1, 100, "ana")])]), 150
    )
    feed_rows = [
        {
            "page_id": 1,
            "ns": 0,
            "revision_id": epoch,
            "contributor": {"ip": None, "username": name},
        }
        | dict.fromkeys(["edited_at", "published_at"], epoch_to_datetime(epoch))
        for epoch, name in [(400, "bo"), (200, "cy"), (900, "di")]
    ]

    def apply_feed_rows(row_count):
        running_scores = RunningScores(spark, str(tmp_path), 1000)
        apply_feed_by_month(
            running_scores,
            history,
            to_dataframe(spark, "revision_feed", feed_rows[:row_count]),
        )
        return (
            dict(running_scores.scores().select("contributor", "score_sum").collect()),
            running_scores.applied_batches(),
        )

    def interrupt(*_):
        raise InterruptedError

    apply_feed_rows(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningScores, "_score_changes", interrupt)
        apply_feed_rows(1)
    assert apply_feed_rows(2) == ({"ana": 100, "cy": 200, "bo": 600}, [0, 1, 2])
    assert (
        apply_feed_rows(3)
        == apply_feed_rows(3)
        == ({"ana": 100, "cy": 200, "bo": 500, "di": 100}, [0, 1, 2, 3])
    )


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_backlog_scores_match_per_batch_scores_on_edge_cases(
    spark, tmp_path, monkeypatch, snapshot_every
):
    table_factory = partial(BatchTable, snapshot_every=snapshot_every)
    monkeypatch.setattr("editlife.plans.scoring.incremental.BatchTable", table_factory)
    existing_edits = edits(
        spark,
        (1, 1, 100, "ana"),
        (1, 2, 200, None),
        (1, 5, 500, "bo"),
        (2, 3, 100, "cy"),
        (3, 4, 0, "di"),
    )
    first_batch = edits(
        spark,
        *[(1, 9, 900, "cy")] * 2,
        (1, 5, 950, "eve"),
        (2, 8, 800, "bo"),
        (None, 6, 600, "ana")
    )
    second_batch = edits(
        spark,
        (1, 10, 300, "di"),
        (1, 9, 900, "cy"),
        (2, 7, 700, None),
        (3, None, 400, "eve"),
    )
    backlog_scores, per_batch_scores = (
        RunningScores(spark, str(tmp_path / name), 1000)
        for name in ("together", "single")
    )
    for batch_no, batch in enumerate([existing_edits, first_batch, second_batch]):
        per_batch_scores.apply(batch_no, batch)
    backlog_scores.apply(0, existing_edits)
    backlog = backlog_scores.backlog(
        first_batch.withColumn("turn", F.lit(1)).union(
            second_batch.withColumn("turn", F.lit(2))
        ),
        "turn",
    )
    for backlog_batch_no in (1, 2):
        backlog_scores.apply(
            backlog_batch_no,
            backlog.edits.filter(F.col("turn") == backlog_batch_no),
            backlog,
        )
    assert_same_rows(backlog_scores.scores(), per_batch_scores.scores().collect())


def test_resumes_interrupted_multi_month_feed(spark, tmp_path, monkeypatch):
    history = EditHistory(
        to_dataframe(spark, "page_histories", [page(1, [revision(1, 100, "ana")])]), 150
    )
    feed_rows = [
        {
            "page_id": 1,
            "ns": ns,
            "revision_id": epoch,
            "contributor": {"ip": None, "username": name},
        }
        | {
            "edited_at": epoch_to_datetime(epoch),
            "published_at": epoch_to_datetime(month * 31 * DAY),
        }
        for month, (ns, epoch, name) in enumerate(
            [(0, 400, "bo"), (0, 900, "di"), (1, 500, "eve"), (0, 200, "cy")]
        )
    ]
    feed_df = to_dataframe(spark, "revision_feed", feed_rows)
    running_scores = RunningScores(spark, str(tmp_path), 1000)

    def interrupt(*_):
        raise InterruptedError

    apply_feed_by_month(running_scores, history, feed_df.limit(0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("editlife.plans.scoring.incremental._new_tails", interrupt)
        apply_feed_by_month(running_scores, history, feed_df)
    apply_feed_by_month(running_scores, history, feed_df)
    expected = [("ana", 100), ("cy", 200), ("bo", 500), ("di", 100)]
    assert_same_rows(
        running_scores.scores().select("contributor", "score_sum"), expected
    )
    # One batch for the history, one interrupted before its month was recorded, and four monthly batches.
    assert running_scores.applied_batches() == [0, 1, 2, 3, 4, 5]


def test_dump_merge_is_idempotent(spark, odd_data, tmp_path):
    history = read_history(spark, odd_data)
    table = DumpScoreTable(spark, str(tmp_path))
    table.advance(history, EARLIER_DUMP_TIME)
    expected = (
        table.advance(history, DUMP_TIME)
        .select("contributor", "new_sum", "new_count")
        .collect()
    )
    files_before = sorted(tmp_path.rglob("*"))
    table.advance(history, DUMP_TIME)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert_same_rows(table.scores(), expected)


def test_equal_sized_feeds_in_same_month_are_both_applied(spark, tmp_path):
    history = EditHistory(to_dataframe(spark, "page_histories", []))
    running_scores = RunningScores(spark, str(tmp_path), 1000)
    for epoch, name in [(400, "bo"), (900, "cy")]:
        row = {
            "page_id": 1,
            "ns": 0,
            "revision_id": epoch,
            "contributor": {"ip": None, "username": name},
        }
        row |= dict.fromkeys(["edited_at", "published_at"], epoch_to_datetime(epoch))
        apply_feed_by_month(
            running_scores, history, to_dataframe(spark, "revision_feed", [row])
        )
    assert_same_rows(
        running_scores.scores().select("contributor", "score_sum"),
        [("bo", 500), ("cy", 100)],
    )


def test_report_sorts_preview_deterministically_and_tracks_total_time(spark):
    report = RunReport("test")
    df = spark.createDataFrame(
        [("cy", 1), ("bo", 2), ("di", 0), ("ana", 1)], "name string, total long"
    )
    for stage_name in ("first", "second"):
        with report.stage(stage_name):
            report.preview(df, [F.desc("total")], count=3)
    assert report.figures["first rows"] == [("bo", 2), ("ana", 1), ("cy", 1)]
    assert report.total_seconds >= sum(report.seconds.values()) > 0
