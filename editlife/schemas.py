"""Explicit schemas, so that no job needs an extra scan for schema inference."""

from pyspark.sql.types import ArrayType, StructType

CONTRIBUTOR = StructType().add("ip", "string").add("username", "string")


def _build_page_schema(with_text: bool) -> StructType:
    revision = (
        StructType()
        .add("id", "long")
        .add("parentid", "long")
        .add("timestamp", "timestamp")
        .add("contributor", CONTRIBUTOR)
    )
    if with_text:
        revision.add("text", "string")
    return (
        StructType()
        .add("id", "long")
        .add("ns", "integer")
        .add("title", "string")
        .add("revision", ArrayType(revision))
    )


PAGE = _build_page_schema(with_text=True)

# Spark does not prune nested fields below an explode once two or more are used. Reading with this schema excludes
# the revision text, which accounts for nearly all of a store's size, from the scan.
PAGE_WITHOUT_TEXT = _build_page_schema(with_text=False)

FEED_REVISION = (
    StructType()
    .add("revision_id", "long")
    .add("page_id", "long")
    .add("ns", "integer")
    .add("title", "string")
    .add("parent_id", "long")
    .add("edited_at", "timestamp")
    .add("contributor", CONTRIBUTOR)
    .add("text", "string")
    .add("published_at", "timestamp")
)

DUMP_LINE = (
    StructType().add("file_name", "string").add("line_no", "long").add("line", "string")
)

PAGE_FILE = StructType().add("file_name", "string").add("page_xml", "string")

VERDICT = (
    StructType()
    .add("verdict_id", "long")
    .add("contributor", "string")
    .add("decided_at", "timestamp")
    .add("is_bad", "boolean")
)

NAMESPACE = StructType().add("ns", "integer").add("ns_name", "string")

CSV_LINE = StructType().add("line_id", "long").add("line", "string")
