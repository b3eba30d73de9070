"""Audit dumps and split them into one document per page."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editlife.functions.aggregates import count_where
from editlife.reporting import RunReport
from editlife.sources.dumps import (
    REVISION_OPEN,
    REVISIONS_PER_PIECE,
    read_dump_groups,
    build_page_chunks,
    build_page_documents,
    stable_file_splits,
)
from editlife.sources.folders import (
    LARGE_ROW_OPTIONS,
    materialize,
    require_paths_absent,
    scratch_scope,
)
from editlife.sources.page_xml import DOCUMENT_TABLE, extract_raw_page_id

_DOCUMENT_SCHEMA = (
    "file_name string, dump_name string, page_xml string, complete boolean"
)

# A dump's file name ends in its first and last page id, as in ``history.xml-p100p199.bz2``.
_ID_RANGE_PATTERN = r"p([0-9]+)p([0-9]+)(?:\.\w+)*\z"


def split_dumps(
    spark: SparkSession, dump_paths: Sequence[str], output: str
) -> RunReport:
    """Write each page of the dumps as a named, self-contained document under ``output``, which must not exist yet.

    The documents are stored as rows of one Parquet table, as millions of small files would overwhelm the converter.
    """
    require_paths_absent(spark, output)
    report = RunReport("split")
    with report.stage("split"), stable_file_splits(spark):
        for lines in read_dump_groups(spark, *dump_paths):
            with scratch_scope():
                documents = build_page_documents(build_page_chunks(lines)).drop(
                    "piece_no"
                )
                renamed = documents.toDF(*StructType.fromDDL(_DOCUMENT_SCHEMA).names)
                renamed.write.options(**LARGE_ROW_OPTIONS).parquet(
                    f"{output}/{DOCUMENT_TABLE}", mode="append"
                )
    report.record({"pages": read_documents(spark, output).count()})
    return report


def read_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``split_dumps``: one row per ``page_file``, with the ``file_name`` of its source dump."""
    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(
        f"{output}/{DOCUMENT_TABLE}"
    )
    return documents.toDF("page_file", "file_name", "page_xml", "complete")


def audit_dumps(lines: DataFrame) -> DataFrame:
    """Return each dump's page and revision counts, largest page size, and indicators of truncation or missing lines."""
    pages = (
        build_page_chunks(lines, text=False)
        .groupBy("file_name", "page_no")
        .agg(
            *(F.sum(name).alias(name) for name in ["lines", "revisions", "bytes"]),
            count_where(F.col("opens")).alias("openings"),
            F.bool_or("closes").alias("closes"),
            F.max(F.struct("split", "line_no", "closes_root")).alias("ending"),
        )
    )
    is_page = F.col("page_no").isNotNull()
    opened_count = F.count("page_no")
    closed_count = count_where(is_page & F.col("closes"))
    return pages.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        opened_count.alias("pages"),
        closed_count.alias("closed_pages"),
        (F.sum("openings") - opened_count).alias("nested_openings"),
        F.sum(F.when(is_page, F.col("revisions")).otherwise(0)).alias("revisions"),
        F.max(F.when(is_page, F.col("bytes"))).alias("largest_page_bytes"),
        (F.max("ending")["closes_root"] & (opened_count == closed_count)).alias(
            "ends_properly"
        ),
    )


def audit_id_ranges(*dump_groups: DataFrame) -> DataFrame:
    """For each dump with pages, count the page ids outside its file name's range and those also in another dump.

    Overlapping dumps store a page twice, which doubles its contributors' edit counts and halves their means.
    ``dump_groups`` is one or more DataFrames of lines, each containing whole dumps.
    """
    with stable_file_splits(dump_groups[0].sparkSession):
        id_counts = reduce(
            DataFrame.union,
            [materialize(_count_page_ids(lines)) for lines in dump_groups],
        )
    # Ids are already aggregated to one row per dump, so duplicates within a dump do not inflate this count.
    id_counts = id_counts.withColumn(
        "dumps", F.count("page_id").over(Window.partitionBy("page_id"))
    )
    first_id, last_id = (
        F.regexp_extract("file_name", _ID_RANGE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return id_counts.groupBy(
        "file_name", first_id.alias("first_id"), last_id.alias("last_id")
    ).agg(
        F.count("page_id").alias("page_ids"),
        count_where(~F.col("page_id").between(first_id, last_id)).alias("out_of_range"),
        count_where(F.col("dumps") > 1).alias("also_elsewhere"),
        F.sum(F.when(F.col("page_id").isNull(), F.col("count")).otherwise(0)).alias(
            "pages_without_id"
        ),
    )


def _count_page_ids(lines: DataFrame) -> DataFrame:
    """Count occurrences of each page id per dump, using only the text before the first revision in each chunk."""
    text = F.col("text")
    open_tag = REVISION_OPEN.strip()
    head = F.concat_ws(
        "",
        F.substring_index(text, open_tag, 1),
        F.when(text.contains(open_tag), open_tag),
    ).alias("head")
    header_xml = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "line_no", head)))["head"], "\n"
    )
    chunks = build_page_chunks(lines, REVISIONS_PER_PIECE).filter(
        F.col("page_no").isNotNull() & (F.col("piece_no") == 0)
    )
    pages = chunks.groupBy("file_name", "page_no").agg(
        extract_raw_page_id(header_xml).alias("page_id")
    )
    return pages.groupBy("file_name", "page_id").count()
