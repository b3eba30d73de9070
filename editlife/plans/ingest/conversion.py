"""Convert page files or full dumps into the nested page store. Rejected pages are quarantined, never dropped."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife import schemas
from editlife.functions.epochs import epoch_seconds
from editlife.operators.groups import Groups
from editlife.operators.lookups import materialize_for_join
from editlife.reporting import RunReport
from editlife.sources.dumps import (
    REVISIONS_PER_PIECE,
    read_dump_groups,
    build_multi_chunk_documents,
    build_page_chunks,
    standalone_xml,
    stable_file_splits,
    build_single_chunk_documents,
)
from editlife.sources.folders import (
    materialize,
    materialize_with_aggregates,
    scratch_scope,
)
from editlife.sources.page_store import QUARANTINE_SCHEMA, SOURCE_COLUMN, PageStore
from editlife.sources.page_xml import (
    parse_pages,
    read_page_files,
    repartition_for_parsing,
)

TRUNCATED_REASON = "cut_off"

_HEADER_COLUMNS = ["id", "ns", "title"]
_PARSED_COLUMNS = [*schemas.PAGE.names, *QUARANTINE_SCHEMA.names]

_OPENING_TAG = r"""<[^/!?](?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+(?<!/)>"""


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into a nested page. Rejected files get a ``reason`` and keep their raw ``page_xml``."""
    return _parse_whole_documents(
        files.withColumns(
            {
                SOURCE_COLUMN: F.col("file_name"),
                "piece_no": F.lit(0),
                "closes": F.lit(True),
            }
        )
    )


def parse_dumps(
    lines: DataFrame, revisions_per_piece: int = REVISIONS_PER_PIECE
) -> DataFrame:
    """Parse dump pages like ``parse_files``. Long page histories are parsed in pieces and produce multiple rows."""
    chunks = build_page_chunks(lines, revisions_per_piece)
    single_chunk_docs = build_single_chunk_documents(chunks).withColumnRenamed(
        "page_file", SOURCE_COLUMN
    )
    multi_chunk_docs = build_multi_chunk_documents(chunks).withColumnRenamed(
        "page_file", SOURCE_COLUMN
    )
    return _parse_whole_documents(single_chunk_docs).unionByName(
        _parse_pieces(multi_chunk_docs)
    )


def _parse_whole_documents(documents: DataFrame) -> DataFrame:
    return _validate_standalone(
        parse_pages(repartition_for_parsing(documents), F.col("page_xml"))
    )


def _validate_standalone(parsed: DataFrame) -> DataFrame:
    return (
        parsed.withColumn(
            "reason",
            F.when(F.col("closes"), F.col("reason")).otherwise(TRUNCATED_REASON),
        )
        .withColumn("page_xml", F.when(F.col("reason").isNotNull(), F.col("page_xml")))
        .select(*_PARSED_COLUMNS)
    )


def _parse_pieces(documents: DataFrame) -> DataFrame:
    """Parse page pieces and propagate each page's header and rejection reason to all of its pieces."""
    pieces, (has_split_pages, has_unclosed_markup) = materialize_with_aggregates(
        parse_pages(repartition_for_parsing(documents), standalone_xml()).withColumns(
            _bad_split_indicators()
        ),
        F.bool_or(F.col("piece_no") > 0),
        F.bool_or("leaves_open"),
    )
    if not has_split_pages:
        return _validate_standalone(pieces)
    if has_unclosed_markup:
        pieces = _reparse_merged_pieces(pieces)
    reason = (
        F.when(F.bool_or("closes"), F.max("reason"))
        .otherwise(TRUNCATED_REASON)
        .alias("reason")
    )
    page_metadata = materialize_for_join(
        pieces.groupBy(SOURCE_COLUMN).agg(
            *(F.max(name).alias(name) for name in _HEADER_COLUMNS), reason
        )
    )
    validated = Groups.measure(pieces, SOURCE_COLUMN).join(
        pieces.drop(*_HEADER_COLUMNS, "reason"),
        page_metadata,
        spread_by=F.col("piece_no"),
    )
    return validated.withColumn(
        "page_xml", F.when(F.col("reason").isNotNull(), F.col("page_xml"))
    ).select(*_PARSED_COLUMNS)


def _bad_split_indicators() -> dict[str, Column]:
    """Build the ``leaves_open`` and ``may_close`` flags for CDATA, comments, processing instructions and elements.

    Inside these constructs, a line can be mistaken for the start of a revision. An unescaped ampersand sets neither
    flag and a missing closing line sets only ``leaves_open``, so ordinary corruption does not force a long page into
    a single task.
    """
    xml = standalone_xml()
    is_malformed = F.col("reason") == "malformed"
    tag_balance = F.when(
        is_malformed,
        F.regexp_count(xml, F.lit(_OPENING_TAG)) - F.regexp_count(xml, F.lit("</")),
    )
    has_closing_delimiter = reduce(
        or_,
        (F.col("page_xml").contains(delimiter) for delimiter in ("]]>", "-->", "?>")),
    )
    return {
        "leaves_open": F.when(is_malformed, xml.rlike("<[!?]") | (tag_balance > 0)),
        "may_close": has_closing_delimiter | (tag_balance < 0),
    }


def _reparse_merged_pieces(pieces: DataFrame) -> DataFrame:
    """Merge and reparse each page's pieces from the first flagged ``leaves_open`` to the last flagged ``may_close``."""
    piece_no = F.col("piece_no")
    merge_ranges = pieces.groupBy(SOURCE_COLUMN).agg(
        F.min(F.when(F.col("leaves_open"), piece_no)).alias("first"),
        F.max(F.when(F.col("may_close"), piece_no)).alias("last"),
    )
    with_ranges = pieces.join(
        materialize_for_join(merge_ranges.filter(F.col("first") < F.col("last"))),
        SOURCE_COLUMN,
        "left",
    )
    in_merge_range = piece_no.between(F.col("first"), F.col("last")).eqNullSafe(True)
    merged_xml = F.array_join(
        F.sort_array(F.collect_list(F.struct(piece_no, "page_xml")))["page_xml"], ""
    )
    merged_pieces = (
        with_ranges.filter(in_merge_range)
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.min(piece_no).alias("piece_no"),
            F.bool_or("closes").alias("closes"),
            merged_xml.alias("page_xml"),
        )
    )
    reparsed = materialize(parse_pages(merged_pieces, standalone_xml()))
    return with_ranges.filter(~in_merge_range).select(*reparsed.columns).union(reparsed)


def select_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        *schemas.PAGE.names, SOURCE_COLUMN
    )


def select_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names)


def add_files(
    files: DataFrame,
    store: PageStore,
    part: str,
    report: RunReport,
    max_files: int | None = None,
) -> None:
    """Add page files to the store as one part. They are read, parsed and written in one pass, including rejects."""
    parsed = parse_files(files)
    with report.stage(f"load, parse and write {part}"):
        store.add_parsed(
            part, parsed.repartition(max_files, SOURCE_COLUMN) if max_files else parsed
        )


def add_dumps(
    dumps: Sequence[str],
    store: PageStore,
    part: str,
    report: RunReport,
    revisions_per_piece: int = REVISIONS_PER_PIECE,
) -> None:
    """Split and parse dumps, then write accepted and rejected pages to the store as one part per dump group.

    The last part is named ``part``, so its presence marks the whole load as complete. Completed parts are skipped.
    """
    dump_groups = read_dump_groups(store.spark, *dumps)
    part_names = [
        *(
            f"{part}-{number}-of-{len(dump_groups)}"
            for number in range(1, len(dump_groups))
        ),
        part,
    ]
    for part_name, lines in zip(part_names, dump_groups):
        if part_name not in store.parts():
            with scratch_scope(), stable_file_splits(store.spark):
                with report.stage(f"find the pages of {part_name}"):
                    parsed = parse_dumps(lines, revisions_per_piece)
                with report.stage(f"parse and write {part_name}"):
                    store.add_parsed(part_name, parsed)


def convert_page_files(
    spark: SparkSession, source: str, output: str, max_files: int | None = None
) -> RunReport:
    """Convert a directory of page files into a new page store at ``output``."""
    store = PageStore(spark, output)
    store.require_empty()
    report = RunReport("convert")
    # Spark lists files eagerly when a source is opened, which is slow for directories with millions of files.
    with report.stage("list files"):
        files = read_page_files(spark, source)
    add_files(files, store, "files", report, max_files)
    report_contents(store, report)
    return report


def ingest_dumps(
    spark: SparkSession,
    dumps: Sequence[str],
    output: str,
    revisions_per_piece: int = REVISIONS_PER_PIECE,
) -> RunReport:
    """Load full dumps directly into a new page store at ``output``."""
    store = PageStore(spark, output)
    store.require_empty()
    report = RunReport("ingest")
    add_dumps(dumps, store, "dumps", report, revisions_per_piece)
    report_contents(store, report)
    return report


def report_contents(store: PageStore, report: RunReport) -> None:
    """Read the store back and record its row count and the number of quarantined pages per reason."""
    stored = store.pages().select(F.lit("stored rows").alias("reason"))
    quarantined = (
        store.set_aside()
        .filter(F.col("piece_no") == 0)
        .select(F.concat(F.lit("quarantined as "), "reason"))
    )
    with report.stage("read back"):
        report.record(
            dict(stored.union(quarantined).groupBy("reason").count().collect())
        )


def flatten_stored_revisions(
    pages: DataFrame, first_position: Column | None = None
) -> DataFrame:
    """Explode pages into one row per revision with its ``position``. A page with no revisions still yields one row."""
    start_position = F.lit(1) if first_position is None else first_position
    exploded = pages.select(
        F.col("id").alias("page_id"),
        "ns",
        "title",
        start_position.alias("first"),
        F.posexplode_outer("revision"),
    )
    return exploded.select(
        "page_id",
        "ns",
        "title",
        (F.col("first") + F.col("pos")).alias("position"),
        *revision_fields(F.col("col")),
    )


def revision_fields(revision: Column) -> list[Column]:
    return [
        revision["id"].alias("revision_id"),
        revision["parentid"].alias("parent_id"),
        epoch_seconds(revision["timestamp"]).alias("start_epoch"),
        revision["contributor"]["username"].alias("username"),
        revision["contributor"]["ip"].alias("ip"),
        revision["text"].alias("text"),
    ]


def reconcile_source_documents(store: PageStore, text: bool = True) -> DataFrame:
    """Return each source document's ingestion ``status``, plus its page header and revision statistics if stored."""
    zero = F.lit(0).cast("long")
    aggregates = [
        F.sum(F.coalesce(F.array_size("revision"), zero)).alias("revisions"),
        epoch_seconds(F.max(F.array_max("revision.timestamp"))).alias("last_epoch"),
    ]
    if text:
        char_count = F.aggregate(
            "revision.text", zero, lambda acc, x: acc + F.coalesce(F.length(x), zero)
        )
        aggregates.append(F.sum(F.coalesce(char_count, zero)).alias("text_chars"))
    stored = (
        store.pages(text, extra=f"{SOURCE_COLUMN} string")
        .groupBy(
            SOURCE_COLUMN,
            F.lit("stored").alias("status"),
            F.col("id").alias("page_id"),
            "ns",
            "title",
        )
        .agg(*aggregates)
    )
    status = F.when(F.col("reason") == TRUNCATED_REASON, TRUNCATED_REASON).otherwise(
        "invalid"
    )
    quarantined = (
        store.set_aside()
        .filter(F.col("piece_no") == 0)
        .select(SOURCE_COLUMN, status.alias("status"))
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)
