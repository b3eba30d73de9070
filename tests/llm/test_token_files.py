"""Check that token files round-trip the reference tokenizer's ids exactly, in document order."""

import random
from collections import Counter
from io import BytesIO

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editlife.llm.token_files import read_token_files, write_token_files
from editlife.llm.token_format import (
    RANKS_FILE,
    SUFFIX,
    TokenBlock,
    decode_numbers,
    encode_numbers,
    read_blocks,
)
from editlife.llm.tokenizing import TokenizerFile
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.named("word_bpe_49k.json")


def test_each_control_byte_encodes_four_lengths():
    control, data = encode_numbers(np.array([1, 0x0302, 0x060504, 0x0A090807, 256]))
    assert control.tolist() == [0b11_10_01_00, 0b00_00_00_01]
    assert data.tolist() == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0, 1, 0, 0, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_integer_encoding_round_trips(numbers):
    assert (
        decode_numbers(
            *encode_numbers(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


def test_rejects_invalid_and_truncated_files():
    with pytest.raises(ValueError, match="not a token file"):
        list(read_blocks(BytesIO(bytes(64))))
    with pytest.raises(ValueError):
        list(
            read_blocks(
                BytesIO(
                    TokenBlock(
                        0, 0, np.array([7]), np.array([2]), np.array([1, 300])
                    ).to_bytes()[:-1]
                )
            )
        )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_id_order(spark, tokenizer, tmp_path, end_id):
    rng = random.Random(1)
    output_dir = tmp_path / "token files"
    rows = [
        (n * 7 % 300, generate_text(rng, rng.randrange(40))) for n in range(300)
    ] + make_edge_case_rows()
    rows.append((400, "Before<|endoftext|>after <|ENDOFTEXT|> it's  É"))
    write_token_files(
        create_corpus_df(spark, rows),
        str(output_dir),
        tokenizer,
        end_id,
        block_tokens=500,
    )
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    reference = Tokenizer.from_str(tokenizer.definition)
    expected = [
        (n, (*reference.encode(text or "", add_special_tokens=False).ids, end_id))
        for n, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()

    token_counts = Counter(token_id for _, ids in expected for token_id in ids)
    ids_by_rank = np.fromfile(output_dir / RANKS_FILE, "<u4")
    assert ids_by_rank.tolist() == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )
    files = sorted(output_dir.glob(f"*{SUFFIX}"))
    decoded_blocks = [
        ids_by_rank[block.ranks]
        for path in files
        for block in read_blocks(BytesIO(path.read_bytes()))
    ]
    assert b"".join(decoded_blocks) == b"".join(row.ids for row in actual)
    assert len(decoded_blocks) > 2 * len(files) > 4
    assert sum(path.stat().st_size for path in files) < 1.5 * token_counts.total()


@pytest.mark.parametrize(
    "doc_id, texts", [(7, 900), (None, 900), (7, 1)], ids=["one id", "no id", "one row"]
)
def test_skewed_doc_id_is_spread_across_write_tasks(
    spark, tokenizer, tmp_path, doc_id, texts
):
    rows = [(doc_id, f"text {n % texts}") for n in range(900)] + [
        (n, "other") for n in range(100)
    ]
    write_token_files(
        create_corpus_df(spark, rows).repartition(24),
        str(tmp_path / "tokens"),
        tokenizer,
        2,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path / "tokens")).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in actual] == sorted(
        (n for n, _ in rows), key=lambda n: -1 if n is None else n
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    assert max(Counter(row.file for row in actual).values()) < len(rows) / 2


def test_empty_corpus_output_is_readable_and_not_overwritten(
    spark, tokenizer, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)
    write_token_files(create_corpus_df(spark, []), output_dir, tokenizer, 2)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_corpus_df(spark, []), output_dir, tokenizer, 2)
