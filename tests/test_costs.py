"""Jobs read and shuffle only the data they need, regardless of total input size. All test data is synthetic."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from editlife.functions.epochs import DAY
from editlife.operators import similarity
from editlife.operators.lookups import KeySet, Spans
from editlife.plans.history.edits import EditHistory
from editlife.plans.history.pages import new_year_snapshots
from editlife.plans.ingest import conversion, splitting
from editlife.plans.scoring.incremental import RunningScores, apply_feed_by_month
from editlife.plans.store import compaction, updates
from editlife.session import session_settings
from editlife.sources import folders
from editlife.sources.dumps import read_dump_groups
from editlife.sources.page_store import PageStore
from editlife.sources.tables import table_path
from editlife.streaming.activity import BusyPages
from editlife.streaming.alerts import Reverts
from editlife.streaming.contributors import EditSessions
from tests.comparing import assert_same_rows
from tests.made_up_wiki import (
    to_dataframe,
    render_page_xml,
    dump_lines,
    epoch_to_datetime,
    make_linear_page,
    write_data_folder,
)
from tests.measuring import measured

PAGES, REVISIONS, TEXT_BYTES = 50, 20, 4000
TOTAL_TEXT_BYTES = PAGES * REVISIONS * TEXT_BYTES


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


@pytest.fixture(params=["few keys", "too many keys to broadcast"])
def any_number_of_keys(request, monkeypatch):
    if request.param != "few keys":
        monkeypatch.setattr("editlife.operators.lookups.MAX_BROADCAST_ROWS", 8)


@pytest.fixture(scope="module")
def heavy_pages():
    """Pages with random hex text, so that shuffle compression does not affect byte counts."""
    rng = random.Random(1)
    texts = iter(lambda: rng.randbytes(TEXT_BYTES // 2).hex(), None)
    return [
        make_linear_page(
            n, *((1_570_000_000 + k, "ana", next(texts)) for k in range(REVISIONS))
        )
        for n in range(PAGES)
    ]


@pytest.fixture
def heavy_store(spark, heavy_pages, tmp_path):
    return PageStore(
        spark,
        table_path(
            write_data_folder(tmp_path, {"page_histories": heavy_pages}),
            "page_histories",
        ),
    )


def make_chained_edits(spark, start, end):
    """Generate one edit per minute, assigned round-robin to 300 pages and 70 contributors."""
    revision_id = F.col("id")
    return spark.range(start, end, numPartitions=2).select(
        F.pmod(revision_id, F.lit(300)).alias("page_id"),
        revision_id.alias("revision_id"),
        (revision_id - 300).alias("parent_id"),
        (revision_id * 60).alias("start_epoch"),
        F.pmod(revision_id, F.lit(70)).cast("string").alias("contributor"),
        F.unhex(F.md5(revision_id.cast("string"))).alias("digest"),
    )


@pytest.mark.parametrize("kind", [RunningScores, EditSessions, BusyPages, Reverts])
def test_batch_reads_do_not_scale_with_history_size(spark, tmp_path, kind):
    def measure_rows_read(history_size):
        job = kind(spark, str(tmp_path / str(history_size)))
        job.apply(batch_no=0, edits=make_chained_edits(spark, -history_size, 0))
        with measured(spark) as metrics:
            job.apply(batch_no=1, edits=make_chained_edits(spark, 0, 1000))
        return metrics.rows_read

    assert measure_rows_read(200_000) <= 1.5 * measure_rows_read(20_000)


def test_late_edits_scan_page_histories_once(no_broadcasts, tmp_path):
    edits = make_chained_edits(no_broadcasts, 0, 120_000)
    is_late = F.col("revision_id").between(119_000, 119_299)
    job, single_batch_job = (
        RunningScores(no_broadcasts, str(tmp_path / name))
        for name in ("late", "at once")
    )
    job.apply(0, edits.filter(~is_late))
    with measured(no_broadcasts) as metrics:
        job.apply(1, make_chained_edits(no_broadcasts, 118_900, 119_400))
    assert metrics.rows_read < 1.5 * 120_000 and metrics.rows_shuffled < 0.25 * 120_000
    single_batch_job.apply(0, edits)
    assert_same_rows(job.scores(), single_batch_job.scores().collect())


def test_monthly_batches_with_late_edits_share_one_history_scan(spark, tmp_path):
    late_edits = [
        {
            "page_id": n % 300,
            "ns": 0,
            "revision_id": n,
            "contributor": {"ip": None, "username": "ana"},
        }
        | {
            "edited_at": epoch_to_datetime(-DAY),
            "published_at": epoch_to_datetime(n // 300 * 31 * DAY),
        }
        for n in range(900)
    ]
    job = RunningScores(spark, str(tmp_path))
    empty_history = EditHistory(to_dataframe(spark, "page_histories", []))
    job.apply_once("history", make_chained_edits(spark, -120_000, 0))
    with measured(spark) as metrics:
        apply_feed_by_month(
            job, empty_history, to_dataframe(spark, "revision_feed", late_edits)
        )
    assert metrics.rows_read < 1.5 * 120_000
    assert job.scores().agg(F.sum("score_count")).first()[0] == 120_900


def test_snapshots_shuffle_only_selected_revision_text(
    no_broadcasts, heavy_store, any_number_of_keys
):
    with measured(no_broadcasts) as metrics:
        assert (
            len(new_year_snapshots(EditHistory(heavy_store.pages(text=True))).collect())
            == PAGES
        )
    assert metrics.bytes_shuffled < 0.15 * TOTAL_TEXT_BYTES


def test_upsert_does_not_shuffle_unchanged_pages(
    no_broadcasts, heavy_store, tmp_path, any_number_of_keys
):
    rows = [
        {"file_name": f"f{n}", "page_xml": render_page_xml(make_linear_page(n // 2))}
        for n in range(2 * PAGES - 4, 130)
    ]
    target = PageStore(no_broadcasts, str(tmp_path / "store"))
    with measured(no_broadcasts) as metrics:
        result = updates.upsert_pages(
            heavy_store, to_dataframe(no_broadcasts, "page_files", rows), target
        )
    assert metrics.bytes_shuffled < 0.1 * TOTAL_TEXT_BYTES
    expected = [("kept", PAGES - 2), ("replaced", 2), ("inserted", 15)]
    assert_same_rows(result.groupBy("action").sum("page_rows"), expected)


def test_compaction_shuffles_text_once(no_broadcasts, heavy_store, tmp_path):
    with measured(no_broadcasts) as metrics:
        compaction.compact_store(
            heavy_store,
            PageStore(no_broadcasts, str(tmp_path / "store")),
            file_size="1m",
        )
    assert 0.9 * TOTAL_TEXT_BYTES < metrics.bytes_shuffled < 1.2 * TOTAL_TEXT_BYTES
    assert (
        max(
            path.stat().st_size
            for path in tmp_path.glob("store/*/table=pages/*.parquet")
        )
        < 2**20
    )


def test_dump_text_is_neither_shuffled_nor_copied_to_scratch(
    no_broadcasts, heavy_pages, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path / "shared"))
    (tmp_path / "dump.xml").write_text("\n".join(dump_lines(heavy_pages)))
    (lines,) = read_dump_groups(no_broadcasts, str(tmp_path / "dump.xml"))
    monkeypatch.setattr("editlife.sources.page_xml._SOURCE_BYTES_PER_CORE", 1)
    with measured(no_broadcasts) as metrics:
        assert len(conversion.parse_dumps(lines).collect()) == PAGES
        assert splitting.audit_id_ranges(lines).first().page_ids == PAGES
    assert metrics.bytes_shuffled < 0.1 * TOTAL_TEXT_BYTES
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("shared/**/*.parquet"))
        < 0.05 * TOTAL_TEXT_BYTES
    )


def test_similarity_join_prunes_candidate_pairs_for_popular_pages(spark, monkeypatch):
    rng = random.Random(2)
    original = similarity.meetings
    candidates = []
    rows = [
        (owner, item)
        for owner in range(6000)
        for item in rng.sample(range(60), rng.choice([5, 6, 6, 6]))
    ]
    monkeypatch.setattr(
        similarity,
        "meetings",
        lambda signatures: candidates.append(original(signatures)) or candidates[0],
    )
    with measured(spark) as metrics:
        pair_count = similarity.find_similar_sets(
            spark.createDataFrame(rows, "owner int, item int"), Fraction(3, 5), 5
        ).count()
    assert (
        pair_count > 100
        and candidates[0].count() < 1_200_000
        and metrics.rows_shuffled < 400_000
    )


@pytest.mark.parametrize("most_fetched", [10, 10_000])
def test_spans_cover_all_values_and_exclude_largest_gaps(
    spark, monkeypatch, most_fetched
):
    monkeypatch.setattr("editlife.operators.lookups._MAX_STRETCHES", most_fetched)
    values = [None, -(2**63), 2**63 - 1, *(n * n for n in range(200))]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    spans = Spans.covering(df, "value")
    assert df.filter(spans.meet("value")).count() == len(values) - 1
    assert sum(high - low for low, high in spans.bounds) <= 199**2
    assert df.filter(Spans.covering(df.limit(0), "value").meet("value")).isEmpty()


def test_spans_merge_across_small_gaps(spark):
    df = spark.range(0, 30_000, 3).union(spark.range(90_000, 90_001))
    assert Spans.covering(df, "id").bounds == [(0, 29_997), (90_000, 90_000)]


def test_key_set_separates_matched_and_unmatched_rows(spark, any_number_of_keys):
    keys = KeySet(spark.range(0, 300, 3))
    df = spark.range(300).union(spark.sql("SELECT NULL"))
    assert set(range(0, 300, 3)) <= {row.id for row in keys.candidates(df).collect()}
    assert_same_rows(keys.others(df), [(None,), *((n,) for n in range(300) if n % 3)])
