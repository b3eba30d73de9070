"""Exact token counts for documents of any length, computed in one pass without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from editlife.llm.batches import split_batches
from editlife.llm.corpus import field_ddl
from editlife.llm.expressions import text_or_empty
from editlife.llm.overlaps import ChunkingConfig, encode_in_chunks
from editlife.llm.tokenizing import (
    MAX_BATCH_BYTES,
    Encoder,
    TokenizerFile,
    broadcast_encoder,
)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``n_widenings`` for each row of ``docs``.

    Texts longer than one chunk are encoded in overlapping chunks and spliced (see ``overlaps``), giving the same count
    as encoding the whole text. A special token's literal string counts as that token. Null and empty texts have zero
    bytes and zero tokens. Rows with null or duplicate ids are counted individually. Empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer, chunking)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_count_batch_tokens(batch["text"], get_encoder(), chunking),
                }
            )

    schema = f"{field_ddl(docs, 'doc_id')}, n_bytes long, n_tokens long, n_chunks long, n_widenings long"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        count_partition_tokens, schema
    )


def _count_batch_tokens(
    texts: pa.Array, encoder: Encoder, chunking: ChunkingConfig
) -> dict[str, np.ndarray]:
    needs_chunking = pc.utf8_length(texts).to_numpy() > chunking.chunk_chars
    n_tokens, n_chunks, n_widenings = np.zeros((3, len(texts)), np.int64)
    _, bounds = encoder.encode(texts.filter(~needs_chunking))
    n_tokens[~needs_chunking], n_chunks[~needs_chunking] = np.diff(bounds), 1
    for row in np.flatnonzero(needs_chunking):
        for splice in encode_in_chunks(encoder.tokenizer, texts[row].as_py(), chunking):
            n_tokens[row] += len(splice.ids)
            n_chunks[row] += 1
            n_widenings[row] += splice.widenings
    n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return {
        "n_bytes": n_bytes,
        "n_tokens": n_tokens,
        "n_chunks": n_chunks,
        "n_widenings": n_widenings,
    }
