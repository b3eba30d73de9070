"""Read single-page XML documents and parse them into nested page rows, with a rejection reason for invalid ones."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife import schemas
from editlife.functions.aggregates import evaluate_once
from editlife.operators.partitioning import spread
from editlife.sources.dumps import ROOT_CLOSE, source_file_name, decode_uri_component
from editlife.sources.folders import exists

# Name of the document table inside the splitter's output folder.
DOCUMENT_TABLE = "page_files.parquet"

# Read every value as a string and cast it afterwards. With typed fields, Spark's XML parser silently drops a
# revision that has one invalid value, which would inflate the lifetime of the previous revision.
_DOCUMENT_SCHEMA = """
    page array<struct<
        id: string, ns: string, title: string,
        revision: array<struct<
            id: string, parentid: string, timestamp: string,
            contributor: struct<ip: string, username: string>,
            text: string>>>>,
    end_of_document string,
    unparsed string
"""
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "excludeAttribute": "true",
}

# The parser ignores everything after the root's closing tag. To detect trailing content, insert a sentinel before
# the last closing tag: the root contains the sentinel only if nothing but comments and whitespace follow the root.
_LAST_CLOSING_TAG = (
    r"(?s)</[^<>]+>[ \t\r\n]*+(?:(?><!--.*?-->|<\?.*?\?>)[ \t\r\n]*+)*+\z"
)
_END_SENTINEL = "<end_of_document/>"
_STANDARD_ENDING = f"{ROOT_CLOSE}\n"

# In a case-insensitive session the parser treats <ID> as <id>, so known tags with different casing are renamed.
# The second pattern consumes everything before such a tag, to skip false matches inside CDATA and comments.
_MISCASED_TAG = r"(?=[a-z]*+[A-Z])(?i:page|id|ns|title|revision|parentid|timestamp|contributor|ip|username|text)[\s/>]"
_UP_TO_MISCASED_TAG = rf"(?s)\G(?:[^<]++|<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)|<(?!/?{_MISCASED_TAG}))*+</?"

_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

# The size of a Parquet row group, which is not splittable. Shuffling a document is much cheaper than parsing it.
_SOURCE_BYTES_PER_CORE = 128 * 1024**2


def find_document_table(spark: SparkSession, path: str) -> str | None:
    """Return the path of the Parquet document table at or under ``path``, or None if the input is XML files."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path
    return (
        f"{path}/{DOCUMENT_TABLE}"
        if exists(spark, f"{path}/{DOCUMENT_TABLE}")
        else None
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``page_xml`` from a folder or glob of XML files, splitter output, or a Parquet table."""
    table_path = find_document_table(spark, path)
    if table_path:
        return spark.read.schema(schemas.PAGE_FILE).parquet(table_path)
    texts = spark.read.text(path, wholetext=True)
    non_empty_paths = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"))
    )
    return with_empty_files(
        to_page_files(texts), _list_input_files(texts), non_empty_paths
    )


def _list_input_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file Spark listed for a source, keeping the paths in the JVM."""
    spark = files.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def with_empty_files(
    files: DataFrame, all_paths: DataFrame, non_empty_paths: DataFrame
) -> DataFrame:
    """Add an empty document for each ``path`` only in ``all_paths``. Spark lists zero-byte files but emits no row."""
    missing = all_paths.select(_file_name_from_path("path")).exceptAll(
        non_empty_paths.select(_file_name_from_path("path"))
    )
    return files.select("file_name", "page_xml").unionByName(
        missing.withColumn("page_xml", F.lit(""))
    )


def _file_name_from_path(path_col: str) -> Column:
    return decode_uri_component(F.substring_index(path_col, "/", -1)).alias("file_name")


def to_page_files(texts: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path").alias("path")
    return texts.select(
        source_file_name().alias("file_name"), F.col("value").alias("page_xml"), path
    )


def repartition_for_parsing(files: DataFrame) -> DataFrame:
    return spread(files, _SOURCE_BYTES_PER_CORE)


def extract_raw_page_id(xml: Column) -> Column:
    """Extract the first id before any revision, or null if invalid. Uses a regex, so it works on malformed XML too."""
    header = F.substring_index(xml, "<revision>", 1)
    return F.regexp_extract(header, r"(?s)<id>(.*?)</id>", 1).try_cast("long")


def parse_pages(documents: DataFrame, xml: Column) -> DataFrame:
    """Parse the XML into ``id``, ``ns``, ``title`` and ``revision`` columns, and add a rejection ``reason``.

    The reason is ``empty``, ``malformed`` (not well-formed, or not exactly one page under the root),
    ``bad_page_field``, ``bad_revision_field``, or null for a valid page. A rejected page's columns are null.
    """
    prepared = documents.withColumn("document", _rename_miscased_tags(xml))
    prepared = prepared.withColumn("document", _add_end_sentinel(F.col("document")))
    parsed = prepared.withColumn(
        "document",
        evaluate_once(F.from_xml("document", _DOCUMENT_SCHEMA, _XML_OPTIONS)),
    )
    document = F.col("document")
    page = F.get(document["page"], 0)
    is_well_formed = (
        document["unparsed"].isNull()
        & document["end_of_document"].isNotNull()
        & (F.size(document["page"]) == 1)
    )
    columns = {
        "id": _try_cast_long(page["id"]),
        "ns": page["ns"].try_cast("int"),
        "title": page["title"],
        "revision": F.transform(page["revision"], _cast_revision),
    }
    reason = (
        F.when(
            ~F.coalesce(is_well_formed, F.lit(False)),
            F.when(xml.rlike(r"\S"), "malformed").otherwise("empty"),
        )
        .when(
            _cast_failed(page["id"], F.col("id"))
            | _cast_failed(page["ns"], F.col("ns")),
            "bad_page_field",
        )
        .when(
            F.array_contains(
                F.zip_with(page["revision"], "revision", _any_cast_failed), True
            ),
            "bad_revision_field",
        )
    )
    valid_columns = {
        name: F.when(F.col("reason").isNull(), F.col(name)) for name in columns
    }
    return (
        parsed.withColumns(columns)
        .withColumn("reason", reason)
        .withColumns(valid_columns)
        .drop("document")
    )


def _rename_miscased_tags(xml: Column) -> Column:
    renamed = F.regexp_replace(xml, _UP_TO_MISCASED_TAG, "$0other-case-")
    return F.when(xml.rlike(f"</?{_MISCASED_TAG}"), renamed).otherwise(xml)


def _add_end_sentinel(xml: Column) -> Column:
    """Insert the end sentinel, by offset for the standard ending, as a regex scan costs half as much as parsing."""
    position = F.octet_length(xml) - len(_STANDARD_ENDING) + 1
    via_offset = F.overlay(
        xml.cast("binary"), F.lit(_END_SENTINEL).cast("binary"), position, 0
    ).cast("string")
    via_regex = F.regexp_replace(xml, _LAST_CLOSING_TAG, f"{_END_SENTINEL}$0")
    return F.when(xml.endswith(_STANDARD_ENDING), via_offset).otherwise(via_regex)


def _try_cast_long(value: Column) -> Column:
    return value.try_cast("long")


def _try_cast_timestamp(value: Column) -> Column:
    return F.when(value.rlike(_UTC_TIMESTAMP_PATTERN), value.try_cast("timestamp"))


def _cast_failed(written: Column, converted: Column) -> Column:
    return written.isNotNull() & converted.isNull()


def _any_cast_failed(written: Column, converted: Column) -> Column:
    return reduce(
        or_,
        (
            _cast_failed(written[name], converted[name])
            for name in ("id", "parentid", "timestamp")
        ),
    )


def _cast_revision(revision: Column) -> Column:
    return F.struct(
        _try_cast_long(revision["id"]).alias("id"),
        _try_cast_long(revision["parentid"]).alias("parentid"),
        _try_cast_timestamp(revision["timestamp"]).alias("timestamp"),
        revision["contributor"].alias("contributor"),
        revision["text"].alias("text"),
    )
