"""End-to-end CLI tests, from dump files on disk to the dashboard tables."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from editlife import cli
from editlife.catalog import PREDICTIONS
from editlife.defaults import DUMP_TIME
from editlife.plans.dashboard.refresh import write_histograms
from editlife.sources.database import FolderDatabase
from editlife.sources.tables import table_path
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.made_up_wiki import (
    to_arrow_table,
    render_page_xml,
    dump_lines,
    make_linear_page,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Write a sample dump and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    pages = [
        make_linear_page(1, (100, "ana", "a"), (400, "bo", "b")),
        make_linear_page(2, (900, "ana", "c")),
    ]
    (tmp_path / "dump.xml").write_text("\n".join(dump_lines(pages)))
    return lambda command: cli.run(
        spark, [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_from_dump_to_dashboard(spark, run, tmp_path):
    run("audit-dumps @dump.xml --output @audit")
    run("split @dump.xml --output @documents")
    run("convert @documents --output @store --shards")
    run("score @store --dump-time 1000 --database @database")
    run("export @store --database @database")
    run("dashboard --database @database --metrics Sum Count")

    database = FolderDatabase(spark, str(tmp_path / "database"))
    assert pq.read_table(tmp_path / "audit")["ends_properly"].to_pylist() == [True]
    assert database.read("article_revisions").count() == 3
    listing_df = database.read("dashboard_listing")
    assert listing_df.columns == [
        "row_no",
        "User",
        "Sum",
        "Avg",
        "Count",
        "isRegistered",
    ]
    assert_same_rows(
        listing_df, [(1, "bo", 600, 600.0, 1, True), (2, "ana", 400, 200.0, 2, True)]
    )
    assert {row.metric for row in database.read("dashboard_histograms").collect()} == {
        "Sum",
        "Count",
    }

    write_histograms(database, database)
    assert {row.metric for row in database.read("dashboard_histograms").collect()} == {
        "Sum"
    }
    with pytest.raises(ValueError, match="Sum, Avg, Count"):
        write_histograms(database, database, ["Extra"])


def test_store_maintenance_commands(spark, run, tmp_path, odd_data):
    (tmp_path / "newer").mkdir()
    (tmp_path / "newer" / "page_000001").write_text(
        render_page_xml(make_linear_page(2, (950, "cy", "d")))
    )
    run("ingest @dump.xml --output @store")
    run("upsert @store @newer")
    run(f"merge-feed @store {table_path(odd_data, 'revision_feed')}")
    run("compact @store")
    run("page @store 2 --output @page")
    run("analyse page_main_holders @store --dump-time 1000 --output @holders")
    assert pq.read_table(tmp_path / "page")["username"].to_pylist() == ["cy"]
    holders_df = spark.read.parquet(str(tmp_path / "holders")).select(
        "page_id", "contributor", "held_seconds"
    )
    assert_same_rows(holders_df, [(1, "bo", 600), (1, "ana", 300), (2, "cy", 50)])


def test_rollback_requires_verdicts_and_publishes_plan(spark, run, tmp_path, odd_data):
    store = table_path(odd_data, "page_histories")
    feed = table_path(odd_data, "revision_feed")
    command = f"rollback {store} {feed} --dump-time {DUMP_TIME} --database @database --connections 2"
    with pytest.raises(SystemExit, match="rollback needs --verdicts"):
        run(command)
    run(f"{command} --verdicts {table_path(odd_data, 'moderator_verdicts')}")
    published_df = FolderDatabase(spark, str(tmp_path / "database")).read(
        "rollback_plan"
    )
    assert assert_matches_statement(published_df, odd_data, "rollback_plan") > 0


def test_rank_follow_and_colonies_commands(spark, run, tmp_path, odd_data):
    run("rank @dump.xml --dump-time 1000 --output @run --database @database")
    ranked_df = FolderDatabase(spark, str(tmp_path / "database")).read(
        "ranked_contributors"
    )
    assert_same_rows(
        ranked_df.select("contributor", "score_rank"), [("bo", 1), ("ana", 2)]
    )

    feed = table_path(odd_data, "revision_feed")
    verdicts = table_path(odd_data, "moderator_verdicts")
    run(f"follow watchlist {feed} --output @watch --verdicts {verdicts}")
    assert list(tmp_path.glob("watch/queue/batch-*/*.parquet"))

    (tmp_path / "bees.csv").write_text(
        "State,ANSI,Affected by,Year,state_code,Pct\nA,01,Varroa_mites,2018,AA,3\nA,01,Cold,2018,AA,9\n"
    )
    run("colonies @bees.csv --year 2018 --output @mites")
    assert pq.read_table(tmp_path / "mites").to_pylist() == [
        {"state": "A", "ansi": "01", "state_code": "AA", "mean_pct": 3.0}
    ]


def test_page_file_inspection_commands(spark, run, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "sound").write_text(
        render_page_xml(make_linear_page(2, (900, "ana", "c"), (950, "cy", "d")))
    )
    (tmp_path / "files" / "cut").write_text(
        render_page_xml(make_linear_page(3, (5, "di", "e")))[:-20]
    )
    run("ingest @dump.xml --output @store")
    run("quarantine @files --output @tables/faulty")
    run("salvage @files --output @salvaged")
    run("census @files --output @census")
    run("diff @store @files --output @changes")

    quarantined_df = FolderDatabase(spark, str(tmp_path / "tables")).read("faulty")
    assert_same_rows(
        quarantined_df.select("file_name", "reason"), [("cut", "malformed")]
    )
    assert pq.read_table(tmp_path / "salvaged")["revision_id"].to_pylist() == [3001]
    assert (
        "page/revision/contributor/id"
        in pq.read_table(tmp_path / "census")["path"].to_pylist()
    )
    assert pq.read_table(tmp_path / "changes").to_pylist() == [
        {"page_id": 2, "revision_id": 2002, "change": "added"}
    ]


def test_flag_clean_and_update_scores_commands(spark, run, tmp_path, odd_data):
    store = table_path(odd_data, "page_histories")
    feed = table_path(odd_data, "revision_feed")
    run(f"score {store} --dump-time {DUMP_TIME} --database @database")
    run(f"flag {store} --dump-time {DUMP_TIME} --database @database")
    run(f"clean {store} --dump-time {DUMP_TIME} --output @database/edits")
    run(
        f"update-scores {store} {feed} --dump-time {DUMP_TIME} --output @state --database @database"
    )

    database = FolderDatabase(spark, str(tmp_path / "database"))
    assert_matches_statement(
        database.read("flagged_edits"), odd_data, "flagged_edit_evidence"
    )
    assert_matches_statement(database.read("edits"), odd_data, "clean_edit_history")
    assert_matches_statement(
        database.read("running_scores"), odd_data, "incremental_scores"
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_model_trained_on_one_store_predicts_on_another(run, tmp_path, tiny_data, name):
    store = table_path(tiny_data, "page_histories")
    verdicts = table_path(tiny_data, "moderator_verdicts")
    run(
        f"train {name} {store} --dump-time {DUMP_TIME} --model @model --hold-out-from {2**31} --verdicts {verdicts}"
    )
    unseen_pages = [
        make_linear_page(1, (100, "ana", "a"), (400, "bo", "b")),
        make_linear_page(2, (900, "ana", "c")),
    ]
    pq.write_table(
        to_arrow_table("page_histories", unseen_pages), tmp_path / "other.parquet"
    )
    run(
        f"predict {name} @other.parquet --dump-time 1000 --model @model --output @predicted"
    )
    predictions = pq.read_table(tmp_path / "predicted").columns[-1].to_pylist()
    assert len(predictions) == 2 and all(value > 0 for value in predictions)


def test_segment_command(run, tmp_path, tiny_data):
    store = table_path(tiny_data, "page_histories")
    run(
        f"segment {store} --dump-time {DUMP_TIME} --model @centres --segments 2 --output @types"
    )
    assert set(pq.read_table(tmp_path / "types")["segment"].to_pylist()) == {0, 1}


def test_list_command_prints_queries():
    result = subprocess.run(
        [sys.executable, "-m", "editlife", "list"],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
    )
    assert "score_contributors" in result.stdout
