"""Tests that streaming results are independent of feed order, batch boundaries and job restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from editlife.catalog import QUERIES
from editlife.session import session_settings
from editlife.sources.tables import table_path
from editlife.statements import find_sql_files
from editlife.streaming import activity, alerts, contributors, landing, queries
from editlife.streaming.jobs import read_arriving_files, read_feed
from tests import plain_xml
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.made_up_wiki import (
    to_arrow_table,
    make_edge_case_documents,
    epoch_to_datetime,
    write_data_folder,
)

FEED_JOBS = [
    name for name in QUERIES if name.startswith("stream_") and name in find_sql_files()
]


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after the last batch's output is written but before Spark commits it to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_recovers_from_crash_with_out_of_order_batches(spark, odd_data, tmp_path, name):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    input_dir = Path(table_path(str(data_dir), "revision_feed"))
    input_dir.mkdir(parents=True)
    pq.write_table(
        pq.read_table(table_path(odd_data, "moderator_verdicts")),
        table_path(str(data_dir), "moderator_verdicts"),
    )
    feed = pq.read_table(table_path(odd_data, "revision_feed"))

    for batch_index, batch in enumerate([feed[:200], feed[200:330], feed[300:]]):
        pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        result = QUERIES[name](spark, str(data_dir), str(job_dir))
        if batch_index == 1:
            delete_last_commit(job_dir)
    assert_matches_statement(result, odd_data, name)


def make_feed_row(revision_id, epoch):
    contributor = {"ip": None, "username": "ana"}
    return {
        "revision_id": revision_id,
        "page_id": revision_id,
        "ns": 0,
        "edited_at": epoch_to_datetime(epoch),
        "contributor": contributor,
    }


def test_late_edit_merges_two_sessions(spark, tmp_path):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    job = contributors.EditSessions(spark, str(tmp_path / "job"))
    pq.write_table(
        to_arrow_table(
            "revision_feed",
            [make_feed_row(1, 0), make_feed_row(2, 3600), make_feed_row(3, 9000)],
        ),
        input_dir / "a.parquet",
    )
    assert job.catch_up(read_feed(spark, str(input_dir))).count() == 3
    pq.write_table(
        to_arrow_table("revision_feed", [make_feed_row(4, 1800)]),
        input_dir / "b.parquet",
    )
    assert_same_rows(
        job.catch_up(read_feed(spark, str(input_dir))),
        [("ana", 0, 3600, 3, 3), ("ana", 9000, 9000, 1, 1)],
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    job = activity.PageHeads(spark, str(tmp_path / "job"))
    query = job.start(
        read_feed(spark, str(input_dir), files_per_batch=1), every="100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            pq.write_table(
                to_arrow_table("revision_feed", [make_feed_row(file_number, 5)]),
                tmp_path / "arriving",
            )
            (tmp_path / "arriving").rename(input_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert job.result().count() == file_number
    finally:
        query.stop()


def test_landing_writes_full_revisions_partitioned_by_day(spark, tmp_path):
    rows = [
        {**make_feed_row(rev_id, epoch), "text": "whole"}
        for rev_id, epoch in enumerate([86399, 86400, None, -1])
    ]
    queries.stream_land_feed(
        spark,
        write_data_folder(tmp_path, {"revision_feed": rows}),
        str(tmp_path / "job"),
    )
    partitions = sorted(
        path.name for path in (tmp_path / "job" / "revisions").glob("edit_day=*")
    )
    assert partitions == [
        "edit_day=1969-12-31",
        "edit_day=1970-01-01",
        "edit_day=1970-01-02",
    ]
    assert pq.read_table(tmp_path / "job" / "undated")["revision_id"].to_pylist() == [2]
    assert [
        row.text
        for row in landing.FeedLanding(spark, str(tmp_path / "job")).landed().collect()
    ] == ["whole"] * 4


def expected_page_summaries(parsed_pages):
    return [
        (
            (name, True, *plain_xml.summarize_page(page))
            if isinstance(page, dict)
            else (name, False, *[None] * 5)
        )
        for name, page in parsed_pages.items()
    ]


def test_converts_page_files_table(spark, small_data):
    assert_same_rows(
        queries.stream_convert_page_files(spark, small_data),
        expected_page_summaries(plain_xml.parse_page_files(small_data)),
    )


def test_converts_incoming_xml_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "files"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    documents = {
        f"dump_{i:06d}": xml for i, xml in enumerate(make_edge_case_documents())
    }
    for file_names in (list(documents)[:12], list(documents)[12:]):
        for name in file_names:
            (input_dir / name).write_text(documents[name], encoding="utf-8")
        landing.PageFileConversion(spark, str(job_dir)).catch_up(
            read_arriving_files(spark, str(input_dir))
        )
        delete_last_commit(job_dir)
    result = landing.PageFileConversion(spark, str(job_dir)).catch_up(
        read_arriving_files(spark, str(input_dir))
    )
    assert_same_rows(
        result,
        expected_page_summaries(
            {name: plain_xml.parse_page(xml) for name, xml in documents.items()}
        ),
    )


def test_handles_batch_with_only_an_empty_file(spark, tmp_path):
    (tmp_path / "files").mkdir()
    job = landing.PageFileConversion(spark, str(tmp_path / "job"))
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        for name in ("a dümp+%_1", "b"):
            (tmp_path / "files" / name).touch()
            result = job.catch_up(read_arriving_files(spark, str(tmp_path / "files")))
    assert_same_rows(
        result, expected_page_summaries({"a dümp+%_1": "empty", "b": "empty"})
    )


def test_skewed_parent_join_is_salted(hot_spark, tmp_path):
    edits = hot_spark.range(900).selectExpr(
        "1L AS page_id",
        "id AS revision_id",
        "if(id % 3 = 0, 0, id - 1) AS parent_id",
        "string(id) AS contributor",
        "id AS start_epoch",
    )
    pairs = alerts.QuickReplacements(hot_spark, str(tmp_path)).changes(0, edits)
    assert (
        pairs.count() == 899
        and "_salt" in pairs._jdf.queryExecution().executedPlan().toString()
    )
