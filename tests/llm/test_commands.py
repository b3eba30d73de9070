"""Test each CLI command end to end, from input table to output directory, on synthetic pages, texts and labels."""

import os
import random
from collections import Counter

import pytest

from editlife.llm.cli import parse, run_command
from editlife.llm.token_files import read_token_files
from tests.llm.made_up_corpus import create_corpus_df, generate_text

TEXTS = [generate_text(random.Random(seed), 60) for seed in range(3)]
ROWS = [
    (1, TEXTS[0], "wiki"),
    (2, TEXTS[0], "wiki"),
    (3, TEXTS[1], "web"),
    (4, TEXTS[2], "forum"),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return write_rows(
        create_corpus_df(spark, ROWS), tmp_path_factory.mktemp("corpus") / "docs"
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_and_collect(command, input_path, *options, read=spark.read.parquet):
        run_command(
            spark, parse([command, input_path, str(tmp_path / command), *options])
        )
        return read(str(tmp_path / command)).orderBy("doc_id").collect()

    return run_and_collect


def write_rows(df, path):
    df.write.parquet(str(path))
    return str(path)


def get_doc_ids(rows):
    return [row.doc_id for row in rows]


def test_extract_converts_pages_to_documents(spark, run, tmp_path):
    page = (
        7,
        "https://site.example/",
        f"<nav><a href='/'>Home</a></nav><article><p>{TEXTS[0]}</p></article>",
    )
    pages_path = write_rows(
        spark.createDataFrame([page], "page_id long, url string, html string"),
        tmp_path / "pages",
    )
    assert [(row.doc_id, row.text) for row in run("extract", pages_path)] == [
        (7, TEXTS[0])
    ]


def test_filter_commands_return_complete_rows(spark, run, docs, tmp_path):
    benchmark_path = write_rows(
        spark.createDataFrame([(1, TEXTS[1])], "item_id long, text string"),
        tmp_path / "benchmark",
    )
    labels_path = write_rows(
        spark.createDataFrame([(1, 1)], "doc_id long, quality int"), tmp_path / "labels"
    )
    assert [row[:3] for row in run("deduplicate", docs)] == [ROWS[0], *ROWS[2:]]
    assert get_doc_ids(run("decontaminate", docs, "--benchmark", benchmark_path)) == [
        1,
        2,
        4,
    ]
    assert (
        run("filter-quality", docs, "--labels", labels_path, "--threshold", "0.9") == []
    )


def test_mix_excludes_unlisted_sources(run, docs):
    assert Counter(get_doc_ids(run("mix", docs, "--weights", "wiki=1", "web=1"))) == {
        1: 1,
        2: 1,
        3: 2,
    }


def test_fingerprints_spans_and_scores_reflect_duplicates(spark, run, docs, tmp_path):
    original, duplicate, unrelated, _ = (
        row.fingerprint for row in run("fingerprint", docs, "--bins", "64")
    )
    assert original == duplicate != unrelated and len(original) == 4
    assert [row.kept.decode() for row in run("cut-repeats", docs)] == [
        "",
        "",
        *TEXTS[1:],
    ]
    corpus_path = write_rows(create_corpus_df(spark, ROWS[:1]), tmp_path / "corpus")
    scores = run("score-language", docs, "--corpus", corpus_path, "--order", "2")
    assert [row.n_backoffs > 0 for row in scores] == [False, False, True, True]


def test_token_files_contain_counted_tokens_plus_end_id(spark, run, docs):
    tokenizer_args = "--tokenizer", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    written = run(
        "write-tokens",
        docs,
        *tokenizer_args,
        "--end-id",
        "2",
        read=lambda path: read_token_files(spark, path),
    )
    assert [row.n_tokens for row in written] == [
        row.n_tokens + 1 for row in run("count-tokens", docs, *tokenizer_args)
    ]


def test_rejects_existing_output_path(spark, docs):
    with pytest.raises(FileExistsError):
        run_command(spark, parse(["deduplicate", docs, docs]))
