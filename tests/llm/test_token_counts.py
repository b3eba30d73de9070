"""Check that chunked and word-cached encoding produce the same token ids as encoding the full text."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editlife.llm.overlaps import ChunkingConfig, encode_in_chunks
from editlife.llm.token_counts import count_tokens
from editlife.llm.tokenizing import Encoder, TokenizerFile
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        " ",
        " ",
        "　",
        "᠎",
        "​",
    ),
    *(
        "the",
        "Cat",
        "unbelievable",
        "a" * 40,
        "'",
        "'ll",
        "'s",
        "'S",
        "l",
        "2024",
        "7",
        ".",
        "!!",
        "--",
        "\x00",
    ),
    *(
        "é",
        "é",
        "̣",
        "à",
        "İ",
        "Σ",
        "ß",
        "漢字",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "|>",
    ),
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(TokenizerFile.named(request.param), ChunkingConfig(64, 32))


def whole(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def spliced(encoder, text, chunking):
    return [
        token_id
        for splice in encode_in_chunks(encoder.tokenizer, text, chunking)
        for token_id in splice.ids
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(texts | st.none(), max_size=6))
def test_word_cache_matches_full_text_encoding(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        whole(encoder, t) for t in batch
    ]


def test_words_with_arbitrary_delimiters_match_full_text_encoding(encoder):
    rng = random.Random(5)
    fragments = [*FRAGMENTS, *map(chr, range(128)), "</w>", "aB" * 60]
    batch = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    ids, offsets = encoder.encode(pa.array(batch))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        whole(encoder, t) for t in batch
    ]


def test_plain_words_are_not_sent_to_full_tokenizer_individually(monkeypatch):
    encoder = Encoder(TokenizerFile.named("word_bpe_49k.json"))
    rng = random.Random(6)
    recorded_pieces = []
    original_encode = encoder._encoded
    monkeypatch.setattr(
        encoder,
        "_encoded",
        lambda pieces: recorded_pieces.extend(pieces) or original_encode(pieces),
    )
    text = "".join(
        "".join(rng.choices("abcdEfgh", k=7)) + rng.choice([" ", ", ", ".\n"])
        for _ in range(2000)
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == whole(encoder, text)
    assert len(recorded_pieces) < 10


def test_arbitrary_chunk_boundaries_match_full_text_encoding(encoder):
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices(FRAGMENTS, k=150))
        assert spliced(
            encoder, text, ChunkingConfig(rng.randint(50, 90), rng.randint(1, 50))
        ) == whole(encoder, text)


def test_overlap_widens_to_cover_long_word(encoder):
    rng = random.Random(3)
    chunking = ChunkingConfig(1000, 100)
    text = f"{generate_text(rng, 80)} {'ab' * 1500} {generate_text(rng, 900)}"
    widenings = [
        splice.widenings
        for splice in encode_in_chunks(encoder.tokenizer, text, chunking)
    ]
    assert widenings[0] >= 4 and len(widenings) > 4 and not any(widenings[1:])
    assert spliced(encoder, text, chunking) == whole(encoder, text)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    definition = json.loads(TokenizerFile.named("byte_bpe_50k.json").definition)
    definition["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    (tmp_path / "other.json").write_text(json.dumps(definition))
    file = TokenizerFile.read(str(tmp_path / "other.json"))
    text = generate_text(random.Random(4), 100)
    prefix_encoder = Encoder(file, ChunkingConfig(64, 32))
    assert not file.is_word_by_word and prefix_encoder.encode(pa.array([text]))[
        0
    ].tolist() == whole(prefix_encoder, text)


def test_edge_case_token_counts_match_full_text_encoding(spark):
    file = TokenizerFile.named("byte_bpe_50k.json")
    rows = [*make_edge_case_rows(), (1, "é" * 40_000), (2, "a <|endoftext|>")]
    counts = count_tokens(create_corpus_df(spark, rows), file).collect()
    reference_encoder = Encoder(file)
    expected = [
        (doc_id, len((text or "").encode()), len(whole(reference_encoder, text)))
        for doc_id, text in rows
    ]
    assert_same_rows((row[:3] for row in counts), expected)
    assert (
        max(row.n_chunks for row in counts) > 10
        and max(row.n_widenings for row in counts) > 0
    )
    assert count_tokens(create_corpus_df(spark, []), file).collect() == []


def test_count_tokens_does_not_shuffle(spark, tiny_data):
    docs_df = spark.read.parquet(f"{tiny_data}/documents.parquet")
    plan = get_executed_plan(
        count_tokens(docs_df, TokenizerFile.named("byte_bpe_50k.json"))
    )
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
