"""Read multi-page XML dumps as lines and group the lines into pages.

A dump is a single XML document of tens of gigabytes, which Spark's XML source would read in one task. Instead,
splits are read in parallel and each packs its lines into chunks, most of which are complete pages. A split cannot
tell whether it starts inside a page or how many pages precede it, so a first pass computes a few offsets per split,
without keeping any text. These are broadcast to the second pass. Text is shuffled only for pages that cross a
boundary or are long enough to be split into pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife import schemas
from editlife.functions.epochs import floor_div
from editlife.operators.groups import Groups
from editlife.operators.lookups import materialize_for_join
from editlife.operators.partitioning import source_bytes
from editlife.operators.running import previous_non_null, running_sum
from editlife.session import is_single_process, session_settings
from editlife.sources.folders import materialize

# The structural lines of a dump, with their exact indentation.
ROOT_OPEN = "<mediawiki>"
PAGE_OPEN = "  <page>"
REVISION_OPEN = "    <revision>"
PAGE_CLOSE = "  </page>"
ROOT_CLOSE = "</mediawiki>"

# Revisions are weighted by size, one unit per _REVISION_BYTES or part thereof, which caps a piece at about 8 MB.
REVISIONS_PER_PIECE = 500
_REVISION_BYTES = 16 * 1024

# Bytes that a task buffers before packing them into chunks.
_PACK_BYTES = 32 * 1024**2

# Dumps are processed in groups of about this many bytes on disk. Even at 20x compression, a group has few enough
# sections to broadcast.
_GROUP_BYTES = 256 * 1024**3

# An unordered table of lines is sorted into runs of this many lines. Its first rows determine whether this is needed.
_LINES_PER_RUN = 65_536
_PEEK_LINES = 64

_SECTION_KEY = ["file_name", "split", "section"]
_CHUNK_SCHEMA = """
    file_name string, split long, section long, line_no long, is_whole boolean, opens boolean, closes boolean,
    progress long, lines long, revisions long, bytes long, closes_root boolean, text string
"""


def read_dump_lines(
    spark: SparkSession, *paths: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read ``file_name``, ``split``, ``line_no`` and ``line`` from plain or compressed dumps, or tables of dump lines.

    Sorting by ``split`` and ``line_no`` restores a file's line order. Within a split, ``line_no`` is consecutive.
    Only a line feed ends a line. ``only`` optionally restricts the read to the named dumps.
    """
    if _are_parquet_tables(paths):
        lines_df = spark.read.schema(schemas.DUMP_LINE).parquet(*paths)
        lines_df = _arrange_in_runs(
            lines_df.filter(F.col("file_name").isin(only)) if only else lines_df
        )
        return lines_df.select(
            "file_name", F.lit(0).cast("long").alias("split"), "line_no", "line"
        )
    text_df = spark.read.text(list(paths), lineSep="\n")
    for name, file_count in Counter(
        path.rpartition("/")[2] for path in text_df.inputFiles()
    ).items():
        if file_count > 1:
            raise ValueError(
                f"two dumps are called {name}, so their pages would get the same names"
            )
    return (text_df.filter(source_file_name().isin(only)) if only else text_df).select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_dump_groups(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Apply ``read_dump_lines`` to deterministic groups of whole dumps, for sequential processing."""
    lines_df = read_dump_lines(spark, *paths)
    num_groups = math.ceil(source_bytes(lines_df) / _GROUP_BYTES)
    if num_groups <= 1:
        return [lines_df]
    if _are_parquet_tables(paths):
        file_names = sorted(
            name
            for (name,) in spark.read.parquet(*paths)
            .select("file_name")
            .distinct()
            .collect()
        )
    else:
        file_names = sorted(
            unquote(path.rpartition("/")[2]) for path in lines_df.inputFiles()
        )
    group_size = math.ceil(len(file_names) / num_groups)
    return [
        read_dump_lines(spark, *paths, only=file_names[i : i + group_size])
        for i in range(0, len(file_names), group_size)
    ]


def _are_parquet_tables(paths: Sequence[str]) -> bool:
    return all(path.rstrip("/").endswith(".parquet") for path in paths)


def _arrange_in_runs(lines_df: DataFrame) -> DataFrame:
    """Sort unordered lines into runs. Any order yields the same pages, but only consecutive lines can be packed."""
    line_numbers = [row.line_no for row in lines_df.select("line_no").take(_PEEK_LINES)]
    if 2 * np.count_nonzero(np.diff(line_numbers) == 1) >= len(line_numbers) - 1:
        return lines_df
    # Fix the partition count so that every pass assigns the same lines to each task.
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_id = floor_div(F.col("line_no"), _LINES_PER_RUN)
    return lines_df.repartition(
        num_partitions, "file_name", run_id
    ).sortWithinPartitions("file_name", "line_no")


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return decode_uri_component(F.col("_metadata.file_name"))


def decode_uri_component(component: Column) -> Column:
    """Percent-decode a URI component."""
    return F.url_decode(F.replace(component, F.lit("+"), F.lit("%2B")))


def build_page_chunks(
    lines_df: DataFrame, revisions_per_piece: int | None = None, text: bool = True
) -> DataFrame:
    """Group consecutive dump lines into chunks and assign each its ``page_no``, which is null between pages.

    A page starts at an opening tag outside any page and ends at the next closing tag. ``opens`` marks chunks that
    start with an opening tag, and ``closes`` those that end with a closing tag. If ``revisions_per_piece`` is set,
    longer histories are split at revision boundaries into pieces, with ``piece_no`` increasing from 0.
    """
    piece_size = revisions_per_piece or 2**40
    metadata_df = materialize(_packed(lines_df, piece_size, text=False).drop("text"))
    is_whole = F.col("is_whole")
    progress = F.col("progress")
    sections = metadata_df.groupBy(*_SECTION_KEY).agg(
        F.bool_or("opens").alias("opens"),
        F.bool_or("closes").alias("closes"),
        F.max(F.when(is_whole, progress).otherwise(0)).alias("whole_pages"),
        F.max(F.when(is_whole, 0).otherwise(progress)).alias("load"),
        F.max("line_no").alias("last_chunk"),
    )
    by_file = Groups.measure(
        metadata_df.filter(F.col("line_no") == F.col("section")), "file_name"
    )
    offsets_df = materialize_for_join(by_file.split(sections, _compute_section_offsets))
    chunks_df = (
        _packed(lines_df, piece_size, text=True) if text else metadata_df
    ).join(offsets_df, _SECTION_KEY, "left")
    # Section boundaries depend on how the lines are partitioned, which is deterministic for the same files.
    mismatch_error = F.raise_error(
        "the dumps, or the settings by which they are split, changed while they were being read"
    )
    page_offset = F.when(
        F.col("line_no") <= F.col("last_chunk"), F.col("page_offset")
    ).otherwise(mismatch_error)
    piece_no = floor_div(
        F.greatest(F.col("load_offset") + progress - 1, F.lit(0)), piece_size
    )
    return chunks_df.withColumns(
        {
            "page_no": page_offset + F.when(is_whole, progress).otherwise(0),
            "piece_no": F.when(is_whole, 0).otherwise(piece_no).cast("int"),
        }
    )


def _packed(lines_df: DataFrame, piece_size: int, text: bool) -> DataFrame:
    """Pack each partition's lines into chunks without a shuffle.

    Lines are split into segments before an opening page tag, after a closing one and wherever they are not
    consecutive. A short segment that runs from an opening to a closing tag and directly follows another closing tag
    is a complete page regardless of earlier lines: it is marked ``is_whole`` and becomes one chunk. Any other
    segment becomes one chunk per revision.

    A ``section``, identified by its first line number, is either a sequence of whole pages or a single other segment.
    ``progress`` is the section's cumulative page count or revision weight, up to and including the chunk.
    """

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        file_name = batch["file_name"]
        line = batch["line"]
        split = batch["split"].to_numpy()
        line_no = batch["line_no"].to_numpy()
        opens_page, closes_page, opens_revision, closes_root = (
            np.asarray(pc.equal(line, tag))
            for tag in (PAGE_OPEN, PAGE_CLOSE, REVISION_OPEN, ROOT_CLOSE)
        )
        line_bytes = pc.binary_length(line).to_numpy().astype(np.int64) + 1
        same_split = np.asarray(pc.equal(file_name[1:], file_name[:-1])) & (
            np.diff(split) == 0
        )
        is_consecutive = np.r_[False, same_split & (np.diff(line_no) == 1)]
        after_close = is_consecutive & np.roll(closes_page, 1)

        is_segment_start = ~is_consecutive | opens_page | after_close
        segment_starts = np.flatnonzero(is_segment_start)
        is_page = (opens_page & after_close)[segment_starts] & np.logical_or.reduceat(
            closes_page, segment_starts
        )
        segment_weight = np.add.reduceat(
            opens_revision + line_bytes / _REVISION_BYTES, segment_starts
        )
        is_whole = (is_page & (segment_weight < piece_size + 1))[
            np.cumsum(is_segment_start) - 1
        ]
        is_section_start = is_segment_start & ~(is_whole & np.roll(is_whole, 1))

        chunk_bounds = np.r_[
            np.flatnonzero(is_segment_start | (opens_revision & ~is_whole)), len(line)
        ]
        first_idx = chunk_bounds[:-1]
        last_idx = chunk_bounds[1:] - 1
        chunk_bytes = np.add.reduceat(line_bytes, first_idx)
        increments = np.where(
            is_whole[first_idx],
            1,
            opens_revision[first_idx] * (1 + chunk_bytes // _REVISION_BYTES),
        )
        section_first_chunk = np.maximum.accumulate(
            is_section_start[first_idx] * np.arange(len(first_idx))
        )
        running_total = np.cumsum(increments)
        chunk_text = pa.nulls(len(first_idx), line.type)
        if text:
            chunk_text = pc.binary_join(
                pa.ListArray.from_arrays(chunk_bounds, line), pa.scalar("\n", line.type)
            )
        return pa.record_batch(
            {
                "file_name": file_name.take(first_idx),
                "split": split[first_idx],
                "section": line_no[first_idx[section_first_chunk]],
                "line_no": line_no[first_idx],
                "is_whole": is_whole[first_idx],
                "opens": opens_page[first_idx],
                "closes": closes_page[last_idx],
                "progress": running_total
                - (running_total - increments)[section_first_chunk],
                "lines": np.diff(chunk_bounds),
                "revisions": np.add.reduceat(
                    opens_revision.astype(np.int64), first_idx
                ),
                "bytes": chunk_bytes,
                "closes_root": closes_root[last_idx],
                "text": chunk_text,
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _PACK_BYTES:
                yield pack_batch(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pack_batch(pa.concat_batches(buffer))

    return lines_df.mapInArrow(pack_partition, _CHUNK_SCHEMA)


def _compute_section_offsets(sections: DataFrame, by_file: Groups) -> DataFrame:
    """Compute the offsets that turn a section's ``progress`` into a per-file page number or per-page revision weight."""
    order_columns = ["split", "section"]
    opens_page = F.col("opens")
    closes_page = F.col("closes")

    # Regardless of earlier lines, a page is always open after an opening tag and never after a closing tag.
    state_df = by_file.scan(
        sections,
        order_columns,
        was_open=previous_non_null(F.when(opens_page | closes_page, ~closes_page)),
        load_so_far=running_sum("load"),
    )
    in_page = F.col("was_open").eqNullSafe(True)
    is_page_start = opens_page & ~in_page
    prior_weight = F.col("load_so_far") - F.col("load")
    numbered_df = by_file.scan(
        state_df,
        order_columns,
        pages_so_far=running_sum(
            F.when(is_page_start, F.greatest("whole_pages", F.lit(1)))
        ),
        load_at_opening=previous_non_null(F.when(is_page_start, prior_weight)),
    )
    return numbered_df.select(
        *_SECTION_KEY,
        "last_chunk",
        F.when(
            opens_page | in_page, F.col("pages_so_far") - F.col("whole_pages")
        ).alias("page_offset"),
        F.when(in_page, prior_weight - F.col("load_at_opening"))
        .otherwise(0)
        .alias("load_offset"),
    )


def stable_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits identical across passes, even if the executor count changes."""
    config_key = "spark.sql.files.minPartitionNum"
    if is_single_process(spark) or spark.conf.get(config_key, None):
        return nullcontext()
    return session_settings(
        spark, {config_key: str(spark.sparkContext.defaultParallelism)}
    )


def build_page_documents(chunks_df: DataFrame) -> DataFrame:
    """Assemble page documents from the output of ``build_page_chunks``.

    The result has ``page_file``, ``file_name``, ``piece_no``, ``page_xml`` and ``closes``. Concatenating a page's
    ``page_xml`` values in ``piece_no`` order gives its document. If no piece has ``closes`` set, the page is truncated.
    """
    return build_single_chunk_documents(chunks_df).unionByName(
        build_multi_chunk_documents(chunks_df)
    )


def build_single_chunk_documents(chunks_df: DataFrame) -> DataFrame:
    """Build the documents for ``is_whole`` pages, which are one chunk each and need no shuffle."""
    return _as_documents(chunks_df.filter("is_whole"))


def build_multi_chunk_documents(chunks_df: DataFrame) -> DataFrame:
    """Build the documents for pages not marked ``is_whole`` by concatenating each piece's chunks in order."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "line_no", "text")))[
        "text"
    ]
    return _as_documents(
        chunks_df.filter(~F.col("is_whole") & F.col("page_no").isNotNull())
        .groupBy("file_name", "page_no", "piece_no")
        .agg(
            F.bool_or("closes").alias("closes"),
            F.array_join(sorted_texts, "\n").alias("text"),
        )
    )


def _as_documents(pieces_df: DataFrame) -> DataFrame:
    page_xml = F.concat_ws(
        "\n",
        F.when(F.col("piece_no") == 0, ROOT_OPEN),
        "text",
        F.when(F.col("closes"), ROOT_CLOSE),
        F.lit(""),
    )
    page_file = F.format_string("%s_%06d", "file_name", "page_no")
    return pieces_df.select(
        page_file.alias("page_file"),
        "file_name",
        "piece_no",
        page_xml.alias("page_xml"),
        "closes",
    )


def standalone_xml() -> Column:
    """Return a ``build_page_documents`` piece as standalone XML, adding any missing root and page tags."""
    return F.concat_ws(
        "",
        F.when(F.col("piece_no") > 0, f"{ROOT_OPEN}\n{PAGE_OPEN}\n"),
        "page_xml",
        F.when(~F.col("closes"), f"{PAGE_CLOSE}\n{ROOT_CLOSE}\n"),
    )
