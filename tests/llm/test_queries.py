"""Test the queries and pipeline on generated tables against SQL, brute-force references and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from editlife.llm import queries
from editlife.llm.token_files import read_token_files
from editlife.llm.tokenizing import TokenizerFile
from editlife.session import session_settings
from editlife.sources.folders import materialize
from editlife.sources.tables import table_path
from editlife.statements import load_sql_statement
from tests.comparing import assert_same_rows
from tests.llm import test_decontamination, test_repeated_spans, test_simhash
from tests.llm.made_up_corpus import create_corpus_df, make_edge_case_rows
from tests.plain_xml import read_table_rows


def texts_of(data_dir, table_name="documents"):
    return [tuple(row.values())[:2] for row in read_table_rows(data_dir, table_name)]


def reference_token_ids(tokenizer_name, rows):
    tokenizer = Tokenizer.from_str(TokenizerFile.named(tokenizer_name).definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def expected_export(rows):
    rows = sorted(rows)
    token_arrays = [
        np.array([*ids, queries.END_ID], "<u4")
        for ids in reference_token_ids(queries.TRAINING_TOKENIZER, rows)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_arrays)
    ]


def test_token_export(spark, tiny_data):
    assert_same_rows(
        queries.token_export(spark, tiny_data), expected_export(texts_of(tiny_data))
    )


def test_token_counts(spark, tiny_data):
    rows = texts_of(tiny_data)
    counts = map(len, reference_token_ids(queries.COUNTING_TOKENIZER, rows))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert_same_rows(queries.token_counts(spark, tiny_data), expected)


def test_page_texts_match_article_content(spark, small_data):
    expected = []
    for page in read_table_rows(small_data, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, small_data), expected)


def test_quality_is_predicted_on_held_out_documents(spark, small_data):
    predictions = {
        row.doc_id: row for row in queries.document_quality(spark, small_data).collect()
    }
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id, _ in texts_of(small_data)
    }
    held_out = [
        row
        for row in read_table_rows(small_data, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_contamination_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(small_data, name)).create_view(name)
    expected = connection.sql(load_sql_statement("benchmark_contamination")).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, small_data), expected)


def test_repeated_spans_reports_removed_bytes_and_digests(spark, tiny_data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in test_repeated_spans.brute_force_span_removal(
            texts_of(tiny_data), 200
        )
    ]
    assert_same_rows(queries.repeated_spans(spark, tiny_data), expected)


def test_token_files_reflect_every_pipeline_stage(
    spark, tiny_data, tmp_path, monkeypatch
):
    stage_inputs = []
    token_dir = str(tmp_path / "tokens")

    def capture_input(stage):
        return lambda _, df, data_dir: stage_inputs.append(
            [row[:2] for row in df.collect()]
        ) or stage(spark, df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    with session_settings(spark, {queries.TOKEN_FOLDER_SETTING: token_dir}):
        actual_df = corpus_pipeline.run(spark, tiny_data)
    raw, filtered, deduplicated, decontaminated, mixed = stage_inputs

    filtered_by_id = dict(filtered)
    assert set(filtered) < set(raw)
    assert (
        np.mean(
            [
                (row["doc_id"] in filtered_by_id) == row["quality"]
                for row in read_table_rows(tiny_data, "labels")
            ]
        )
        > 0.95
    )
    representative_ids = {
        component_id
        for _, _, component_id in test_simhash.brute_force_clusters(filtered)
    }
    assert len(deduplicated) < len(filtered) and sorted(deduplicated) == sorted(
        (doc_id, filtered_by_id[doc_id]) for doc_id in representative_ids
    )
    contamination = test_decontamination.brute_force_contamination(
        deduplicated, texts_of(tiny_data, "benchmark")
    )
    assert len(decontaminated) < len(deduplicated) and sorted(decontaminated) == sorted(
        (r[0], filtered_by_id[r[0]]) for r in contamination if not r[3]
    )
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert_same_rows(actual_df, expected_export(mixed))
    assert read_token_files(spark, token_dir).count() == len(mixed)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_stages_preserve_input_schema(spark, tiny_data, rows):
    docs_df = create_corpus_df(spark, rows)
    *filter_stages, (_, write_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, tiny_data))
        assert docs_df.dtypes == input_dtypes
    written = write_stage(spark, docs_df, tiny_data).select("doc_id").collect()
    assert_same_rows(written, docs_df.select("doc_id").collect())
    assert len(written) == len({tuple((text or "").split()) for _, text in rows})
