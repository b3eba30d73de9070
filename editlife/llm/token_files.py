"""Read and write a corpus as compact token id files, sorted by ``doc_id``.

Texts are tokenized in their input partitions, and the token ids are range-partitioned by ``doc_id`` in a single
shuffle. See ``token_format`` for the file layout. Executors access the files through ``pyarrow.fs``. Each file is
written atomically and named after its global token offset, so task retries are idempotent.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from editlife.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    run_starts,
)
from editlife.llm.corpus import document_key, field_ddl, shuffle_cleanup_scope
from editlife.llm.ranges import long_array, compute_range_bounds, with_range_partition
from editlife.llm.token_format import RANKS_FILE, SUFFIX, TokenBlock, read_blocks
from editlife.llm.tokenizing import MAX_BATCH_BYTES, TokenizerFile, broadcast_encoder
from editlife.sources.folders import (
    as_uri,
    exists,
    make_folder,
    materialize,
    require_paths_absent,
    release,
    touch,
)

_SUCCESS_MARKER = "_SUCCESS"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    block_tokens: int = 1_000_000,
) -> None:
    """Tokenize each text in full, append ``eos_id`` and write to a new ``folder`` in blocks of about ``block_tokens``.

    Null and empty texts produce only the EOS token. Rows with null ids sort first. Rows that share an id are all
    written, ordered by text hash, so documents upsampled by a data mix stay repeated. Empty input produces a folder
    with no token files. Frequency ranks cover only the token ids that occur, with ties broken by ascending id.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, folder)
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer.definition).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with shuffle_cleanup_scope(spark):
        range_bounds = compute_range_bounds(texts)
        sorted_docs = materialize(
            _sort_within_ranges(
                _encoded(texts, tokenizer, eos_id, id_dtype), range_bounds
            )
        )
    ids_by_rank = _ids_by_frequency(sorted_docs, vocab_size, id_dtype)
    ranks_by_id = np.zeros(vocab_size, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    make_folder(spark, folder)
    uri = as_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_batches = split_batches(batches, "ids", block_tokens * id_dtype.itemsize)
        blocks = (
            block
            for batch in sized_batches
            for block in _build_blocks(batch, id_dtype, ranks_by_id)
        )
        for file_name, file_blocks in groupby(
            _with_file_names(blocks), key=lambda pair: pair[0]
        ):
            _write_file(uri, file_name, (block.to_bytes() for _, block in file_blocks))
            yield pa.record_batch({"name": [file_name]})

    _with_global_offsets(sorted_docs, len(range_bounds)).mapInArrow(
        write_partition, "name string"
    ).count()
    _write_file(uri, RANKS_FILE, [ids_by_rank.astype("<u4").tobytes()])
    touch(spark, f"{folder}/{_SUCCESS_MARKER}")
    release(sorted_docs)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed folder into one row per document: ``doc_id``, ``start`` (global token offset),
    ``n_tokens``, ``file`` (source file name) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    if not exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    ranks_row = (
        spark.read.format("binaryFile")
        .load(f"{folder}/{RANKS_FILE}")
        .select("content")
        .first()
    )
    ids_by_rank = np.frombuffer(ranks_row.content if ranks_row else b"", "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            file_path
            for batch in batches
            for file_path in batch["file_path"].to_pylist()
        ):
            file_system, path = _resolve_filesystem(uri)
            with file_system.open_input_stream(path) as file:
                for block in read_blocks(file):
                    yield _block_to_record_batch(
                        block, path.rpartition("/")[2], ids_by_rank
                    )

    files = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter=f"*{SUFFIX}")
        .select("_metadata.file_path")
    )
    return files.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, file string, ids binary"
    )


def _encoded(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            ids, bounds = get_encoder().encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), bounds[1:], eos_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    texts = docs.select(document_key(), "text")
    return texts.mapInArrow(
        encode, f"{field_ddl(texts, 'key')}, n_tokens long, ids binary"
    )


def _sort_within_ranges(encoded_docs: DataFrame, range_bounds: list[Row]) -> DataFrame:
    """Sort each ``doc_id`` range in its own partition and add each document's token ``offset`` within that range."""
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = with_range_partition(encoded_docs, range_bounds).repartitionById(
        max(len(range_bounds), 1), "range"
    )
    offset = F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
    return partitioned.select(
        "key.doc_id", "range", offset.alias("offset"), "n_tokens", "ids"
    )


def _with_global_offsets(sorted_docs: DataFrame, n_ranges: int) -> DataFrame:
    tokens_per_range = dict(sorted_docs.groupBy("range").sum("n_tokens").collect())
    range_offsets = long_array(
        list(
            accumulate((tokens_per_range.get(i, 0) for i in range(n_ranges)), initial=0)
        )
    )
    return sorted_docs.select(
        "doc_id",
        (F.get(range_offsets, F.col("range")) + F.col("offset")).alias("start"),
        "ids",
    )


def _ids_by_frequency(
    sorted_docs: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", MAX_BATCH_BYTES):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = sorted_docs.select("ids").mapInArrow(
        count_token_ids, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return totals.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _build_blocks(
    batch: pa.RecordBatch, id_dtype: np.dtype, ranks_by_id: np.ndarray
) -> Iterator[TokenBlock]:
    """Yield one block for each run of rows that are contiguous in the corpus."""
    data, byte_bounds = flatten_bytes(batch["ids"])
    ids = data.view(id_dtype)
    bounds = byte_bounds // id_dtype.itemsize
    starts = batch["start"].to_numpy()
    first_rows = run_starts(starts - bounds[:-1])
    for first, end in zip(first_rows, [*first_rows[1:], len(starts)]):
        doc_ids = batch["doc_id"][first:end]
        lengths = np.diff(bounds[first : end + 1])
        ranks = ranks_by_id.take(ids[bounds[first] : bounds[end]])
        yield TokenBlock(
            int(starts[first]),
            doc_ids.null_count,
            doc_ids.fill_null(0).to_numpy(),
            lengths,
            ranks,
        )


def _with_file_names(blocks: Iterable[TokenBlock]) -> Iterator[tuple[str, TokenBlock]]:
    """Pair each block with a file name. Contiguous blocks share a file, named after its first token's global offset."""
    file_name, prev_end = "", None
    for block in blocks:
        if block.start != prev_end:
            file_name = f"{block.start:020d}{SUFFIX}"
        prev_end = block.start + len(block.ranks)
        yield file_name, block


def _block_to_record_batch(
    block: TokenBlock, file_name: str, ids_by_rank: np.ndarray
) -> pa.RecordBatch:
    bounds = np.cumsum([0, *block.lengths])
    n_docs = len(block.doc_ids)
    return pa.record_batch(
        {
            "doc_id": pa.array(block.doc_ids, mask=np.arange(n_docs) < block.n_unnamed),
            "start": block.start + bounds[:-1],
            "n_tokens": block.lengths,
            "file": pa.repeat(file_name, n_docs),
            "ids": to_binary_array(ids_by_rank.take(block.ranks), bounds),
        }
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(folder_uri: str, file_name: str, content: Iterable[bytes]) -> None:
    file_system, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid4().hex}.partial"
    with file_system.open_output_stream(temp_path) as file:
        file.writelines(content)
    file_system.move(temp_path, f"{folder}/{file_name}")
