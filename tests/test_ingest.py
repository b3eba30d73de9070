"""Check XML splitting and conversion against Python's built-in parser, and end to end with files on disk."""

import bz2
import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import pytest

from editlife.defaults import DUMP_TIME
from editlife.plans.ingest import conversion, queries, ranked_run, shards, splitting
from editlife.plans.scoring.publishing import read_scores
from editlife.session import session_settings
from editlife.sources.database import FolderDatabase
from editlife.sources.dumps import (
    build_page_chunks,
    build_page_documents,
    read_dump_lines,
)
from editlife.sources.page_store import PageStore
from editlife.sources.page_xml import read_page_files
from editlife.sources.tables import table_path
from tests import made_up_wiki, plain_xml
from tests.comparing import (
    assert_matches_statement,
    assert_same_rows,
    fetch_statement_rows,
)
from tests.made_up_wiki import render_page_xml, dump_lines, make_linear_page


@pytest.fixture(params=["odd_data", "small_data"])
def data(request):
    return request.getfixturevalue(request.param)


def parse_dumps(data_dir):
    documents = fetch_statement_rows(data_dir, "split_dump_into_pages")
    return {
        row["page_file"]: (
            plain_xml.parse_page(row["page_xml"]) if row["complete"] else "cut_off"
        )
        for row in documents
    }


def expected_page_summaries(data_dir):
    for name, page in parse_dumps(data_dir).items():
        if isinstance(page, dict):
            yield name, "stored", *plain_xml.summarize_page(page), sum(
                len(rev["text"] or "") for rev in page["revision"]
            )
        else:
            yield name, "cut_off" if page == "cut_off" else "invalid", *[None] * 6


def expected_scores(data_dir, pages):
    return fetch_statement_rows(
        made_up_wiki.write_data_folder(data_dir, {"page_histories": list(pages)}),
        "score_contributors",
    )


def test_conversion_preserves_all_values(spark, data):
    expected = []
    for page in plain_xml.filter_valid_pages(plain_xml.parse_page_files(data)).values():
        rows = [
            (position, *plain_xml.flatten_revision(rev))
            for position, rev in enumerate(page["revision"], 1)
        ]
        expected += [
            (page["id"], page["ns"], page["title"], *row)
            for row in rows or [[None] * 7]
        ]
    assert_same_rows(queries.convert_page_files(spark, data), expected)


def test_quarantine_reports_first_rejection_reason(spark, data):
    files = plain_xml.read_table_rows(data, "page_files")
    parsed = [
        (
            row["file_name"],
            plain_xml.parse_page(row["page_xml"]),
            len(row["page_xml"].encode()),
        )
        for row in files
    ]
    assert_same_rows(
        queries.quarantine_page_files(spark, data),
        [row for row in parsed if isinstance(row[1], str)],
    )


def test_salvage_recovers_valid_revisions(spark, data):
    expected = []
    for row in plain_xml.read_table_rows(data, "page_files"):
        if isinstance(plain_xml.parse_page(row["page_xml"]), dict):
            continue
        header, *fragments = row["page_xml"].split("<revision>")
        raw_page_id = header.partition("<id>")[2].partition("</id>")[0].strip()
        for position, fragment in enumerate(fragments, 1):
            element = plain_xml.try_parse_xml(
                "<revision>" + "".join(fragment.partition("</revision>")[:2])
            )
            try:
                revisions = (
                    []
                    if element is None
                    else [plain_xml.flatten_revision(plain_xml.parse_revision(element))]
                )
            except plain_xml.DocumentRejectedError:
                continue
            expected += [
                (
                    row["file_name"],
                    position,
                    int(raw_page_id) if raw_page_id.isdigit() else None,
                    *rev,
                )
                for rev in revisions
            ]
    assert_same_rows(queries.salvage_revisions(spark, data), expected)


def test_xml_element_census_counts_all_elements(spark, data):
    def iter_paths(element, prefix):
        for child in element:
            yield prefix + child.tag
            yield from iter_paths(child, f"{prefix}{child.tag}/")

    roots = [
        plain_xml.try_parse_xml(row["page_xml"])
        for row in plain_xml.read_table_rows(data, "page_files")
    ]
    counts_per_file = [
        Counter(iter_paths(root, "")) for root in roots if root is not None
    ]
    schema_paths = {
        "page",
        *(f"page/{tag}" for tag in ["ns", "id", "title", "revision"]),
    }
    schema_paths |= {
        f"page/revision/{tag}"
        for tag in "id parentid timestamp text contributor contributor/ip contributor/username".split()
    }
    expected = [
        (
            path,
            n,
            sum(path in counts for counts in counts_per_file),
            path in schema_paths,
        )
        for path, n in sum(counts_per_file, Counter()).items()
    ]
    assert_same_rows(queries.xml_element_census(spark, data), expected)


def test_ingest_reconciles_every_page(spark, data):
    assert_same_rows(
        queries.ingest_dump_to_store(spark, data), expected_page_summaries(data)
    )


def test_chunking_long_histories_preserves_results(hot_spark, odd_data, tmp_path):
    conversion.ingest_dumps(
        hot_spark,
        [table_path(odd_data, "dump_lines")],
        str(tmp_path / "store"),
        revisions_per_piece=2,
    )
    store = PageStore(hot_spark, str(tmp_path / "store"))
    assert_same_rows(
        conversion.reconcile_source_documents(store), expected_page_summaries(odd_data)
    )
    assert max(len(row.revision or []) for row in store.pages().collect()) == 2

    quarantined = {}
    for row in store.set_aside().orderBy("piece_no").collect():
        quarantined[row.source_file] = (
            quarantined.get(row.source_file, "") + row.page_xml
        )
    documents = {
        row["page_file"]: row["page_xml"]
        for row in fetch_statement_rows(odd_data, "split_dump_into_pages")
    }
    assert quarantined and quarantined == {
        name: documents[name] for name in quarantined
    }


def test_scores_union_of_three_stores(spark, data, tmp_path):
    converted = [
        *plain_xml.filter_valid_pages(plain_xml.parse_page_files(data)).values(),
        *plain_xml.filter_valid_pages(parse_dumps(data)).values(),
    ]
    expected = expected_scores(
        tmp_path, plain_xml.read_table_rows(data, "page_histories") + converted
    )
    assert_same_rows(
        queries.score_across_roots(spark, data), [row.values() for row in expected]
    )


def test_ranking_from_dumps(spark, data, tmp_path):
    scores = expected_scores(
        tmp_path, plain_xml.filter_valid_pages(parse_dumps(data)).values()
    )
    sums = [row["score_sum"] for row in scores if row["score_sum"] is not None]
    ranks = {total: 1 + sum(other > total for other in sums) for total in sums}
    assert_same_rows(
        queries.dump_to_ranked_scores(spark, data),
        [(*row.values(), ranks.get(row["score_sum"])) for row in scores],
    )


def test_ranking_resumes_after_last_completed_stage(spark, tiny_data, tmp_path):
    class UnreachableDatabase(FolderDatabase):
        def overwrite(self, table, df):
            raise ConnectionError

    dumps = [table_path(tiny_data, "dump_lines")]
    output = str(tmp_path / "run")
    db_path = str(tmp_path / "database")
    with pytest.raises(ConnectionError):
        ranked_run.rank_from_dumps(
            spark, dumps, DUMP_TIME, output, UnreachableDatabase(spark, db_path)
        )
    report = ranked_run.rank_from_dumps(
        spark, ["no longer needed"], DUMP_TIME, output, FolderDatabase(spark, db_path)
    )
    assert list(report.seconds) == ["publish", "read back"]
    published = read_scores(FolderDatabase(spark, db_path), ranked_run.RANKED_TABLE)
    assert_same_rows(
        published, queries.dump_to_ranked_scores(spark, tiny_data).collect()
    )


def test_shard_conversion_resumes_without_reprocessing_or_duplicates(
    spark, odd_data, tmp_path, monkeypatch
):
    source = table_path(odd_data, "page_files")
    output = tmp_path / "store"

    def interrupt_commit(*_):
        raise InterruptedError

    shards.convert_shards(spark, source, str(output), range(4))
    committed_mtimes = {
        path: path.stat().st_mtime_ns for path in output.rglob("*.parquet")
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("editlife.sources.commits.touch", interrupt_commit)
        shards.convert_shards(spark, source, str(output), [4])
    assert len(list(output.glob("*shard-4*/table=pages"))) == 1

    expected = []
    for shard in range(10):
        files = {
            name: page
            for name, page in plain_xml.parse_page_files(odd_data).items()
            if name.endswith(str(shard))
        }
        pages = plain_xml.filter_valid_pages(files).values()
        ids = [page["id"] for page in pages if page["id"] is not None]
        counts = (
            len(files),
            len(files) - len(pages),
            len(pages),
            sum(len(page["revision"]) for page in pages),
        )
        expected.append(
            (shard, *counts, min(ids, default=None), max(ids, default=None))
        )
    assert_same_rows(queries.convert_shards(spark, odd_data, str(output)), expected)
    assert committed_mtimes == {
        path: path.stat().st_mtime_ns for path in committed_mtimes
    }
    assert shards.convert_shards(spark, source, str(output)).figures["to convert"] == []


def make_pages(count):
    return [
        make_linear_page(
            n,
            *(
                (100 * k, f"user {k}", f"line {n} of {k}\n\n<page>")
                for k in range(n % 4)
            ),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "name, encode",
    [("a dump+%.xml", bytes), ("dump.xml.bz2", lambda raw: bz2.compress(raw, 1))],
)
def test_single_file_is_read_in_multiple_partitions(spark, tmp_path, name, encode):
    pages = make_pages(1500)
    lines = dump_lines(pages)
    (tmp_path / name).write_bytes(encode("\n".join(lines).encode()))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                (tmp_path / name).stat().st_size // 5
            )
        },
    ):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() >= 5
        lines_df = read_dump_lines(spark, str(tmp_path))
        assert [(row.file_name, row.line) for row in sorted(lines_df.collect())] == [
            (name, line) for line in lines
        ]
        chunks = build_page_chunks(lines_df)
        assert chunks.filter("is_whole").count() >= 1490
        expected = [
            (f"{name}_{page_no:06d}", render_page_xml(page))
            for page_no, page in enumerate(pages, 1)
        ]
        assert_same_rows(
            build_page_documents(chunks).select("page_file", "page_xml"), expected
        )
    with pytest.raises(Exception, match="changed while they were being read"):
        build_page_documents(chunks).collect()


@pytest.mark.parametrize("name", ["split_dump_into_pages", "audit_dump_files"])
def test_handles_arbitrary_marker_order_and_split_boundaries(hot_spark, tmp_path, name):
    # The dumps are synthetic and intentionally malformed.
    rng = random.Random(9)
    fragments = [
        ["  <page>"],
        ["  </page>"],
        ["    <revision>"],
        [""],
        ["é"],
        ["</mediawiki>"],
    ]
    fragments += [["  <page>", "    <revision>", "  </page>"]] * 4
    rows = [
        {"file_name": f"dump {dump_no}", "line_no": line_no, "line": line}
        for dump_no in range(1, 40)
        for line_no, line in enumerate(
            sum(rng.choices(fragments, k=400 // dump_no), []), 1
        )
    ]
    boundaries = [0, *sorted(rng.sample(range(100, len(rows)), 200)), len(rows)]
    first_run, *runs = (rows[start:end] for start, end in pairwise(boundaries))
    rng.shuffle(runs)
    data_dir = made_up_wiki.write_data_folder(
        tmp_path, {"dump_lines": sum(runs, first_run)}
    )
    assert_matches_statement(
        getattr(queries, name)(hot_spark, data_dir), data_dir, name
    )


def test_chunks_are_size_limited_and_split_on_revision_boundaries(
    spark, tmp_path, monkeypatch
):
    long_page = make_linear_page(
        1, *((n, "ana", "a made-up line\n" * 3000) for n in range(20))
    )
    (tmp_path / "dump.xml").write_text(
        "\n".join(dump_lines([make_linear_page(0), long_page, make_linear_page(2)]))
    )

    def collect_chunks():
        documents = build_page_documents(
            build_page_chunks(
                read_dump_lines(spark, str(tmp_path)), revisions_per_piece=30
            )
        )
        return [
            row.page_xml
            for row in documents.filter("page_file = 'dump.xml_000002'")
            .orderBy("piece_no")
            .collect()
        ]

    default_chunks = collect_chunks()
    assert [chunk.count("<revision>") for chunk in default_chunks] == [10, 10]
    monkeypatch.setattr("editlife.sources.dumps._PACK_BYTES", 1)
    small_batch_chunks = collect_chunks()
    assert all(
        chunk.count("<revision>") == chunk.count("</revision>")
        for chunk in small_batch_chunks
    )
    assert (
        "".join(default_chunks)
        == "".join(small_batch_chunks)
        == render_page_xml(long_page)
    )


def test_audit_detects_overlapping_dumps(spark, tmp_path):
    dumps = {
        "a.xml-p1p3": [1, 3, 3, None],
        "a.xml-p4p9.xml": [3, 4, 10],
        "unnamed": [4],
    }
    for name, ids in dumps.items():
        (tmp_path / name).write_text(
            "\n".join(dump_lines([made_up_wiki.page(page_id, []) for page_id in ids]))
        )
    assert_same_rows(
        splitting.audit_id_ranges(read_dump_lines(spark, str(tmp_path))),
        [
            ("a.xml-p1p3", 1, 3, 2, 0, 1, 1),
            ("a.xml-p4p9.xml", 4, 9, 3, 2, 2, 0),
            ("unnamed", None, None, 1, 0, 1, 0),
        ],
    )


def test_rejects_duplicate_dump_file_names(spark, tmp_path):
    for folder in "ab":
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "dump.xml").write_text("<mediawiki>\n")
    with pytest.raises(ValueError, match="two dumps"):
        read_dump_lines(spark, str(tmp_path / "*"))


def test_split_and_convert_round_trip(spark, tmp_path):
    pages = make_pages(30)
    (tmp_path / "dump.xml").write_text("\n".join(dump_lines(pages)[:-2]))
    dumps = [str(tmp_path / "dump.xml")]
    documents_dir = str(tmp_path / "documents")
    store_dir = str(tmp_path / "store")
    assert splitting.split_dumps(spark, dumps, documents_dir).figures == {"pages": 30}
    second_page = (
        read_page_files(spark, documents_dir)
        .filter("file_name = 'dump.xml_000002'")
        .first()
    )
    assert second_page.page_xml == render_page_xml(pages[1])
    report = conversion.convert_page_files(spark, documents_dir, store_dir)
    assert report.figures == {"stored rows": 29, "quarantined as malformed": 1}
    actual = conversion.flatten_stored_revisions(
        PageStore(spark, store_dir).page(3)
    ).select("revision_id", "text")
    assert_same_rows(actual, [(rev["id"], rev["text"]) for rev in pages[3]["revision"]])

    with pytest.raises(FileExistsError):
        splitting.split_dumps(spark, dumps, documents_dir)
    with pytest.raises(FileExistsError):
        conversion.convert_page_files(spark, documents_dir, store_dir)


def test_converts_xml_files_from_directory(spark, tmp_path):
    source = tmp_path / "files"
    output = tmp_path / "store"
    source.mkdir()
    for page in make_pages(12):
        (source / f"dump_{page['id']:06d}").write_text(render_page_xml(page))
    (source / "dump_000099").write_text("<mediawiki>")
    report = conversion.convert_page_files(spark, str(source), str(output), max_files=1)
    assert report.figures == {"stored rows": 12, "quarantined as malformed": 1}
    assert_same_rows(
        PageStore(spark, str(output)).set_aside(),
        [("dump_000099", 0, "malformed", "<mediawiki>")],
    )
    assert len(list(Path(output).glob("*/table=pages/*.parquet"))) == 1


def test_empty_file_is_quarantined(spark, tmp_path):
    source = tmp_path / "files"
    output = str(tmp_path / "store")
    source.mkdir()
    (source / "a dümp+%_000001").write_text(render_page_xml(make_linear_page(1)))
    (source / "a dümp+%_000002").touch()
    report = conversion.convert_page_files(spark, str(source), output)
    assert report.figures == {"stored rows": 1, "quarantined as empty": 1}
    assert_same_rows(
        PageStore(spark, output).set_aside(), [("a dümp+%_000002", 0, "empty", "")]
    )


def test_embedded_revision_tags_do_not_corrupt_pages_of_any_length(spark, tmp_path):
    fake_revision = "\n    <revision>\n<id>5</id></revision>\n"
    wrappers = ["<sha1><![CDATA[{}]]></sha1>", "<!--{}-->", "<upload>{}</upload>"]
    lines, expected = [], []
    for count, wrapper, repeats in product([499, 500, 1500], wrappers, [1, 1100]):
        xml = "\n".join(
            made_up_wiki.render_page_lines(
                make_linear_page(1, *[(5, "ana", "x")] * count)
            )
        )
        prefix = (
            "</revision>".join(xml.split("</revision>")[: min(count, 500)])
            + "</revision>"
        )
        lines.append(
            prefix + wrapper.format(fake_revision * repeats) + xml[len(prefix) :]
        )
        expected.append((f"dump.xml_{len(lines):06d}", "stored", count))
    (tmp_path / "dump.xml").write_text("\n".join(lines))
    conversion.ingest_dumps(
        spark, [str(tmp_path / "dump.xml")], str(tmp_path / "store")
    )
    reconciliation = conversion.reconcile_source_documents(
        PageStore(spark, str(tmp_path / "store"))
    )
    assert_same_rows(
        reconciliation.select("source_file", "status", "revisions"), expected
    )


def test_carriage_returns_are_not_treated_as_line_separators(spark, tmp_path):
    lines = ["  <page>\r", "  <page>", "one\rtwo\r", "  </page>\r", "  </page>"]
    (tmp_path / "dump.xml").write_bytes("\n".join(lines).encode())
    actual = build_page_documents(
        build_page_chunks(read_dump_lines(spark, str(tmp_path)))
    )
    assert [row.page_xml for row in actual.collect()] == [
        "\n".join(["<mediawiki>", *lines[1:], "</mediawiki>", ""])
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_dumps_are_ingested_in_batches(spark, tmp_path, monkeypatch, as_table):
    dumps, source = {
        f"dümp {n}.xml": dump_lines(make_pages(n + 2)) for n in range(3)
    }, tmp_path / "dumps"
    source.mkdir()
    rows = [
        {"file_name": name, "line_no": n, "line": line}
        for name in dumps
        for n, line in enumerate(dumps[name], 1)
    ]
    if as_table:
        source = Path(
            table_path(
                made_up_wiki.write_data_folder(source, {"dump_lines": rows}),
                "dump_lines",
            )
        )
    size = (
        source.stat().st_size
        if as_table
        else sum((source / n).write_text("\n".join(dumps[n])) for n in dumps)
    )
    monkeypatch.setattr("editlife.sources.dumps._GROUP_BYTES", size // 2 + 1)
    report = conversion.ingest_dumps(spark, [str(source)], str(tmp_path / "store"))
    assert report.figures == {"stored rows": 9}
    assert list(PageStore(spark, str(tmp_path / "store")).parts()) == [
        "dumps-1-of-2",
        "dumps",
    ]
