"""Data quality checks for page files: quarantine invalid files, recover valid revisions and profile schema coverage."""

from collections import Counter
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from editlife import schemas
from editlife.plans.ingest.conversion import (
    parse_files,
    select_rejected,
    revision_fields,
)
from editlife.reporting import RunReport
from editlife.sources.commits import VersionedTable
from editlife.sources.page_store import SOURCE_COLUMN
from editlife.sources.page_xml import (
    parse_pages,
    repartition_for_parsing,
    extract_raw_page_id,
)

_OPENING, _CLOSING = "<revision>", "</revision>"


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the page files that conversion rejects, with their original XML and the rejection ``reason``."""
    return select_rejected(parse_files(files)).select(
        F.col(SOURCE_COLUMN).alias("file_name"), "reason", "page_xml"
    )


def quarantine_files(
    files: DataFrame, table: VersionedTable, report: RunReport
) -> DataFrame:
    """Overwrite the quarantine ``table`` with the invalid files, report counts per reason and return the file list."""
    with report.stage("check"):
        quarantined = table.replace(find_invalid_files(files))
    report.record(dict(quarantined.groupBy("reason").count().collect()))
    return quarantined.select(
        "file_name",
        "reason",
        F.octet_length("page_xml").cast("long").alias("size_bytes"),
    )


def salvage_revisions(invalid_files: DataFrame) -> DataFrame:
    """Recover the valid revisions from invalid files, so one malformed field does not drop a whole page history."""
    fragments = invalid_files.withColumn(
        "page_id", extract_raw_page_id(F.col("page_xml"))
    ).select(
        "file_name",
        "page_id",
        F.posexplode(F.split("page_xml", _OPENING)).alias("position", "stretch"),
    )
    revision_blocks = fragments.filter(
        (F.col("position") > 0) & F.col("stretch").contains(_CLOSING)
    )
    wrapped_xml = F.concat(
        F.lit(f"<root><page>{_OPENING}"),
        F.substring_index("stretch", _CLOSING, 1),
        F.lit(f"{_CLOSING}</page></root>"),
    )
    valid_revisions = parse_pages(revision_blocks, wrapped_xml).filter(
        F.array_size("revision") == 1
    )
    return valid_revisions.select(
        "file_name", "position", "page_id", *revision_fields(F.col("revision")[0])
    )


def profile_xml_elements(files: DataFrame) -> DataFrame:
    """Count each element path in the well-formed files and flag whether the page schema includes it."""
    paths = repartition_for_parsing(files).select(
        F.explode(_count_elements(F.col("page_xml"))).alias("path", "elements")
    )
    path_counts = paths.groupBy("path").agg(
        F.sum("elements").alias("occurrences"), F.count("*").alias("files")
    )
    return path_counts.withColumn(
        "in_schema", F.col("path").isin(_schema_paths("page", schemas.PAGE))
    )


def _schema_paths(path: str, data_type: DataType) -> list[str]:
    if isinstance(data_type, ArrayType):
        return _schema_paths(path, data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return [
        path,
        *(
            subpath
            for field in fields
            for subpath in _schema_paths(f"{path}/{field.name}", field.dataType)
        ),
    ]


def _count_elements(xml: Column) -> Column:
    """Map each element path to its count, or return null for malformed XML.

    Uses expat because Spark's parser only sees elements declared in the schema.
    """

    def count_paths(document: str) -> list[tuple[str, int]] | None:
        counts, tag_stack = Counter(), []

        def handle_start_element(name: str, _: dict) -> None:
            tag_stack.append(name)
            if len(tag_stack) > 1:
                counts["/".join(tag_stack[1:])] += 1

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start_element,
            lambda _: tag_stack.pop(),
        )
        try:
            parser.Parse(document, True)
        except expat.ExpatError:
            return None
        return list(counts.items())

    @F.arrow_udf("map<string, long>")
    def count_paths_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            list(map(count_paths, documents.to_pylist())),
            pa.map_(pa.string(), pa.int64()),
        )

    return count_paths_udf(xml)
