"""Tests for database sinks, versioned tables and scratch storage."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from editlife.catalog import QUERIES
from editlife.session import session_settings
from editlife.sources import database, folders
from editlife.sources.batch_table import BatchTable, appended, sum_by_key, upsert_by_key
from editlife.sources.commits import VersionedTable
from tests.comparing import assert_matches_statement, assert_same_rows

ROWS = [
    (None, None, None),
    (" ", -7, True),
    ('"Zoë", 𝒳', 2**62, False),
    ("x" * 40_000, 0, True),
    ("Zoë", 8, True),
]
SCHEMA = "name string, total long, flag boolean"

SINK_TABLE_BY_QUERY = {
    "score_contributors": "contributor_scores",
    "export_working_revisions": "article_revisions",
    "low_persistence_flags": "flagged_contributors",
    "rollback_plan": "rollback_plan",
    "dashboard_score_table": "dashboard_listing",
    "dashboard_histograms": "dashboard_histograms",
}


@pytest.fixture
def jdbc_url(spark):
    """Return the URL of a new in-memory Derby database. Spark's bundled Derby runs in the test JVM and opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture(params=["jdbc_url", "tmp_path"])
def any_database(request, spark):
    return database.open_database(spark, str(request.getfixturevalue(request.param)))


@pytest.mark.parametrize("name", SINK_TABLE_BY_QUERY)
def test_queries_write_to_configured_database(spark, odd_data, jdbc_url, name):
    with session_settings(spark, {database.DATABASE_SETTING: jdbc_url}):
        row_count = assert_matches_statement(
            QUERIES[name](spark, odd_data), odd_data, name
        )
    assert (
        database.open_database(spark, jdbc_url).count(SINK_TABLE_BY_QUERY[name])
        == row_count
    )


def test_jdbc_driver_and_connection_count_come_from_session_config(spark, jdbc_url):
    settings = {
        database.JDBC_CLASS_SETTING: "org.example.Jdbc",
        database.CONNECTIONS_SETTING: "3",
    }
    with session_settings(spark, {database.DATABASE_SETTING: jdbc_url, **settings}):
        assert database.output_database(spark) == database.open_database(
            spark, jdbc_url, "org.example.Jdbc", 3
        )


def test_table_overwrite_round_trip(spark, any_database):
    any_database.overwrite("scores", spark.range(3))
    any_database.overwrite("scores", spark.createDataFrame(ROWS, SCHEMA))
    assert_same_rows(any_database.read("scores", split_on="total"), ROWS)
    assert_same_rows(any_database.read("scores").filter("name = ' '"), [ROWS[1]])


def test_jdbc_read_is_partitioned(spark, jdbc_url):
    db = database.open_database(spark, jdbc_url)
    db.overwrite("numbers", spark.range(-40, 40))
    assert db.read("numbers", split_on="id").rdd.glom().map(len).collect() == [10] * 8


def test_rewrites_table_when_task_retry_duplicates_rows(spark, jdbc_url, monkeypatch):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not calls:
            original_jdbc(writer, url, table, "append", properties)
        calls.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    db = database.open_database(spark, jdbc_url)
    db.overwrite("numbers", spark.range(5))
    assert (len(calls), db.read("numbers").count()) == (2, 5)


def test_credentials_come_from_the_environment(spark, jdbc_url, monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv(database.USER_ENV_VAR, "scorer")
    monkeypatch.setenv(database.PASSWORD_ENV_VAR, "not-a-real-password")
    db = database.open_database(spark, jdbc_url)
    assert (db.properties["user"], db.properties["password"]) == (
        "scorer",
        "not-a-real-password",
    )
    assert "not-a-real-password" not in repr(db)
    db.overwrite("numbers", spark.range(2))
    assert db.read("scorer.numbers").count() == 2


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.current() is None
    table.replace(spark.range(2))

    def write_then_interrupt(path):
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.add(write_then_interrupt)
    assert spark.read.parquet(table.current()).count() == 2
    assert (
        table.replace(spark.range(3)).count()
        == spark.read.parquet(table.current()).count()
        == 3
    )


@pytest.mark.parametrize(
    "fold, expected",
    [
        (appended, [(key, n) for n in range(7) for key in (None, n % 2)]),
        (sum_by_key("key"), [(None, 21), (0, 12), (1, 9)]),
        (upsert_by_key("key"), [(None, 6), (0, 6), (1, 5)]),
    ],
    ids=["appended", "summed", "upserted"],
)
def test_batches_merge_across_snapshots(spark, tmp_path, fold, expected):
    table = BatchTable(
        spark, str(tmp_path), "key int, value long", fold, snapshot_every=2
    )
    for batch_no in range(7):
        for _ in range(2):
            table.merge(
                batch_no,
                spark.sql(
                    f"SELECT * FROM VALUES (NULL, {batch_no}L), ({batch_no % 2}, {batch_no}L) AS batch(key, value)"
                ),
            )
    assert_same_rows(
        BatchTable(spark, str(tmp_path), "key int, value long", fold).read(), expected
    )
    assert table.batches() == list(range(7))
    assert not list(tmp_path.glob("batch-000000000000*"))


def test_merge_applies_deletes_and_rejects_out_of_order_batches(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "key int, value string", upsert_by_key("key")
    )
    table.merge(1, spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string"))
    table.merge(
        5,
        spark.createDataFrame(
            [(1, None, True), (2, None, False)],
            "key int, value string, is_removed boolean",
        ),
    )
    assert_same_rows(table.read(), [(2, None)])
    assert_same_rows(table.read(before=5), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError):
        table.merge(3, table.read())


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "somebody else's").mkdir()
    with folders.scratch_scope():
        assert all(
            Path(file_uri.removeprefix("file:")).is_relative_to(tmp_path)
            for file_uri in folders.materialize(spark.range(3)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["somebody else's"]


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.shared_folder(spark)


def test_readers_see_old_table_until_overwrite_completes(spark, jdbc_url, monkeypatch):
    db = database.open_database(
        spark, jdbc_url, "org.apache.derby.iapi.jdbc.AutoloadedDriver", connections=2
    )
    db.overwrite("numbers", spark.range(3))
    original_jdbc = DataFrameWriter.jdbc
    observed_counts = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: original_jdbc(*args)
        or observed_counts.append(db.count("numbers")),
    )
    db.overwrite("numbers", spark.range(5))
    assert observed_counts == [3] and db.read("numbers", split_on="id").rdd.glom().map(
        len
    ).collect() == [3, 2]


def test_compaction_is_size_tiered_and_preserves_tombstones(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "key int", upsert_by_key("key"), snapshot_every=2
    )
    for batch_no in range(6):
        table.merge(
            batch_no,
            spark.sql(f"SELECT {batch_no % 5} AS key, {batch_no == 5} AS is_removed"),
        )
    assert_same_rows(table.read(), [(1,), (2,), (3,), (4,)])
    parts = {
        Path(file_uri).parent.name.partition("--")[0]
        for file_uri in table.read().inputFiles()
    }
    assert sorted(int(part.rpartition("-")[2]) for part in parts) == [2, 4]


def test_skipped_compaction_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "id long", snapshot_every=3)
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_merge_tier", lambda *_: None)
        for batch_no in range(3):
            table.merge(batch_no, spark.range(batch_no, batch_no + 1))
    for batch_no in range(3, 6):
        table.merge(batch_no, spark.range(batch_no, batch_no + 1))
    assert_same_rows(table.read(), spark.range(6).collect())
