"""Tests for page store maintenance: correctness, crash safety and idempotency."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from editlife.plans.store import compaction, deliveries, queries, updates
from editlife.sources.page_store import PageStore, read_pages
from editlife.sources.tables import SCHEMAS, read_table, table_path
from tests import plain_xml
from tests.comparing import assert_same_rows, fetch_statement_rows
from tests.made_up_wiki import (
    HOT_PAGE_ID,
    to_dataframe,
    render_page_xml,
    epoch_to_datetime,
    make_linear_page,
    page,
    revision,
    write_data_folder,
)
from tests.measuring import measured


@pytest.fixture(
    params=[("hot_spark", "odd_data"), ("spark", "small_data")],
    ids=["odd", "generated"],
)
def session_and_data(request):
    return map(request.getfixturevalue, request.param)


@pytest.fixture
def source(spark, odd_data):
    return PageStore(spark, table_path(odd_data, "page_histories"))


@pytest.fixture
def target(spark, tmp_path):
    return PageStore(spark, str(tmp_path / "store"))


def split_old_and_new(data_dir):
    old = defaultdict(list)
    for row in plain_xml.read_table_rows(data_dir, "page_histories"):
        old[row["id"]].append(row)
    new = {
        page["id"]: [page]
        for _, page in sorted(
            plain_xml.filter_valid_pages(plain_xml.parse_page_files(data_dir)).items()
        )
    }
    return (
        {page_id: rows for page_id, rows in pages.items() if page_id is not None}
        for pages in (old, new)
    )


def flatten_revisions(rows):
    return [rev or {"id": None} for row in rows for rev in row["revision"] or []]


def test_upsert_replaces_and_inserts(session_and_data):
    spark, data_dir = session_and_data
    old, new = split_old_and_new(data_dir)
    expected = []
    for page_id, rows in (old | new).items():
        action = (
            "kept"
            if page_id not in new
            else "replaced" if page_id in old else "inserted"
        )
        max_revision_id = max(
            (rev["id"] for rev in flatten_revisions(rows) if rev["id"] is not None),
            default=None,
        )
        title = min(
            (row["title"] for row in rows if row["title"] is not None), default=None
        )
        expected.append(
            (
                page_id,
                action,
                len(rows),
                len(flatten_revisions(rows)),
                max_revision_id,
                title,
            )
        )
    assert_same_rows(queries.upsert_redumped_pages(spark, data_dir), expected)


def test_diff_finds_added_removed_and_hidden(session_and_data):
    spark, data_dir = session_and_data
    old, new = split_old_and_new(data_dir)

    def get_author_visibility(rows):
        has_author = defaultdict(bool)
        for rev in flatten_revisions(rows):
            has_author[rev["id"]] |= any(
                (value or "").strip(" \t\r\n")
                for value in (rev.get("contributor") or {}).values()
            )
        return {
            rev_id: visible
            for rev_id, visible in has_author.items()
            if rev_id is not None
        }

    expected = []
    for page_id in old.keys() & new.keys():
        before, after = get_author_visibility(old[page_id]), get_author_visibility(
            new[page_id]
        )
        expected += [
            (page_id, rev_id, "added") for rev_id in after.keys() - before.keys()
        ]
        expected += [
            (page_id, rev_id, "removed") for rev_id in before.keys() - after.keys()
        ]
        expected += [
            (page_id, rev_id, "author_hidden")
            for rev_id in after
            if before.get(rev_id) and not after[rev_id]
        ]
    assert {row[2] for row in expected} == {"added", "removed", "author_hidden"}
    assert_same_rows(queries.diff_redumped_pages(spark, data_dir), expected)


def test_upsert_is_idempotent(spark, odd_data, source, target):
    page_files = read_table(spark, odd_data, "page_files")
    updates.upsert_pages(source, page_files, target)
    first_result = target.pages(text=True).collect()
    updates.upsert_pages(target, page_files, target)
    assert_same_rows(target.pages(text=True), first_result)
    assert not target.set_aside().isEmpty()


def test_merge_feed_is_idempotent(spark, odd_data, source, target):
    feed = read_table(spark, odd_data, "revision_feed")
    updates.merge_feed(source, feed.filter("revision_id % 2 = 0"), target)
    initial_parts = target.parts()
    merge_stats = updates.merge_feed(target, feed, target).collect()
    assert initial_parts.items() < target.parts().items()
    expected = fetch_statement_rows(odd_data, "merge_feed_into_store")
    assert {row.page_id: row.revisions_after for row in merge_stats} == {
        row["page_id"]: row["revisions_after"] for row in expected
    }

    parts = target.parts()
    assert {
        row.inserted for row in updates.merge_feed(target, feed, target).collect()
    } == {0}
    assert target.parts() == parts
    stored_texts = {
        rev.text
        for row in target.pages(text=True).collect()
        for rev in row.revision or []
        if rev
    }
    assert {row.text for row in feed.filter("page_id >= 200").collect()} <= stored_texts


def test_merge_feed_counts_null_and_duplicate_ids(spark, target):
    stored_pages = [
        *[page(1, [revision(11, 100), revision(None, 150), None])] * 2,
        page(2, None),
        page(3, []),
        page(4, [revision(41, 100)]),
        page(None, [revision(91, 100)]),
    ]
    keys = [
        (1, 11),
        (1, 11),
        (1, 12),
        (1, 12),
        (1, None),
        (2, 21),
        (3, 31),
        (5, 51),
        (None, 91),
    ]
    rows = [
        {"page_id": page_id, "revision_id": rev_id, "edited_at": epoch_to_datetime(200)}
        for page_id, rev_id in keys
    ]
    target.add("first", to_dataframe(spark, "page_histories", stored_pages))
    assert updates.merge_feed(
        target, to_dataframe(spark, "revision_feed", []), target
    ).isEmpty()
    expected = [
        (1, False, 2, 1, 2, 200),
        (2, False, 1, 0, 1, 200),
        (3, False, 1, 0, 1, 200),
        (5, True, 1, 0, 1, 200),
        (None, False, 1, 0, 1, 200),
    ]
    assert_same_rows(
        updates.merge_feed(target, to_dataframe(spark, "revision_feed", rows), target),
        expected,
    )


def test_merge_feed_reads_deduplicated_revisions_once(hot_spark, target, tmp_path):
    rows = [
        {
            "page_id": n % 500 if n % 5 else 0,
            "revision_id": n,
            "edited_at": epoch_to_datetime(n),
        }
        for n in range(10_000)
    ]
    data_dir = write_data_folder(
        tmp_path, {"revision_feed": rows, "page_histories": [page(0, [revision(5, 5)])]}
    )
    source = PageStore(hot_spark, table_path(data_dir, "page_histories"))
    with measured(hot_spark) as metrics:
        merge_stats = updates.merge_feed(
            source, read_table(hot_spark, data_dir, "revision_feed"), target
        ).collect()
    assert (
        min(merge_stats) == (0, False, 1999, 1, 2000, 9995)
        and sum(row.inserted for row in merge_stats) == len(rows) - 1
    )
    # The feed is read twice, its distinct revisions once, and the hot key (20% of rows) three more times to split it.
    assert metrics.rows_read < 4 * len(rows)


def test_compaction_limits_row_size_and_is_idempotent(spark, odd_data, source, target):
    compaction.compact_store(source, target, row_bytes=20_000)
    expected = [
        tuple(row.values())
        for row in fetch_statement_rows(odd_data, "compact_page_store")
    ]
    assert_same_rows(compaction.read_compacted_revisions(target), expected)
    rows = target.page(HOT_PAGE_ID).collect()
    assert len(rows) > 5 and all(
        sum(len((rev.text or "").encode()) for rev in row.revision[:-1]) < 20_000
        for row in rows
    )
    assert (
        target.set_aside(compaction.MISSING_ID, SCHEMAS["page_histories"]).count() == 2
    )

    compaction.compact_store(target, target)
    assert_same_rows(compaction.read_compacted_revisions(target), expected)


def test_interrupted_compaction_leaves_store_unchanged(spark, target, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    target.add(
        "first",
        to_dataframe(
            spark, "page_histories", [make_linear_page(1, (5, "ana", "text"))] * 2
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("editlife.sources.commits.touch", interrupt_commit)
        compaction.compact_store(target, target)
    assert target.pages().count() == 2
    compaction.compact_store(target, target)
    assert target.pages().count() == 1


def test_plain_parquet_directories_are_read_only(spark, tmp_path):
    pages = to_dataframe(
        spark,
        "page_histories",
        [
            make_linear_page(2**40, (5, "ana", "text")),
            make_linear_page(2, (6, "bo", "text")),
        ],
    )
    roots = [str(tmp_path / "a"), str(tmp_path / "b")]
    for root in roots:
        pages.write.partitionBy("id").parquet(root)
    assert_same_rows(read_pages(spark, *roots, text=True), pages.collect() * 2)
    with pytest.raises(FileExistsError):
        PageStore(spark, roots[0]).replace(pages)


def test_store_supports_data_skipping_by_page_id(spark, source, target, tmp_path):
    target.add("all", source.pages(text=True))
    assert (
        "EqualTo(id,7)"
        in target.page(HOT_PAGE_ID)._jdf.queryExecution().executedPlan().toString()
    )
    files = list(tmp_path.glob("store/*/table=pages/*.parquet"))
    assert files
    for path in files:
        keys = [
            (row["ns"], row["id"])
            for row in pq.read_table(path).to_pylist()
            if None not in (row["ns"], row["id"])
        ]
        assert keys == sorted(keys)


def test_in_place_upsert_rewrites_only_affected_files(spark, target):
    for name, page_ids in {"touched": [1, 2], "untouched": [3]}.items():
        target.add(
            name,
            to_dataframe(
                spark,
                "page_histories",
                [page(page_id, [], title="Old") for page_id in page_ids],
            ).coalesce(1),
        )
    unaffected_files = target.files_with(lambda pages: pages.filter("id = 3"))
    page_files = to_dataframe(
        spark,
        "page_files",
        [{"file_name": "f", "page_xml": render_page_xml(page(1, [], title="New"))}],
    )
    updates.upsert_pages(target, page_files, target)
    assert_same_rows(
        target.pages().select("id", "title"), [(1, "New"), (2, "Old"), (3, "Old")]
    )
    assert target.files_with(lambda pages: pages.filter("id = 3")) == unaffected_files


def make_feed_row(
    revision_id, edited_epoch, published_epoch, title="Old", parent_id=None
):
    row = {
        "revision_id": revision_id,
        "page_id": 1,
        "ns": 0,
        "title": title,
        "parent_id": parent_id,
    }
    return row | {
        "edited_at": epoch_to_datetime(edited_epoch),
        "published_at": epoch_to_datetime(published_epoch),
    }


def test_imported_revision_is_not_reported_as_page_move(spark):
    rows = [
        make_feed_row(1, 100, 101),
        make_feed_row(2, 200, 201, "New"),
        make_feed_row(3, 5, 301, "New"),
    ]
    feed = to_dataframe(
        spark, "revision_feed", [*rows, rows[1], make_feed_row(4, 400, 401, None)]
    )
    assert_same_rows(
        deliveries.find_page_moves(feed), [(1, 2, None, 200, 0, "New", 0, "Old")]
    )


def test_finds_parents_missing_from_both_feed_and_store(spark):
    pages = to_dataframe(
        spark,
        "page_histories",
        [make_linear_page(1, (5, "ana")), make_linear_page(2, (5, "bo"))],
    )
    parent_ids = {1: 1001, 2: 1, 3: 77, 4: 77, 5: 2001, 6: None}
    rows = [
        make_feed_row(rev_id, 0, 10 * rev_id, parent_id=parent_id)
        for rev_id, parent_id in parent_ids.items()
    ]
    missing_parents = deliveries.find_missing_parents(
        pages, to_dataframe(spark, "revision_feed", rows * 2)
    )
    assert_same_rows(missing_parents, [(1, 77, 2, 30), (1, 2001, 1, 50)])
