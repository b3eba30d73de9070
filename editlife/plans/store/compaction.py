"""Page store compaction: merge split and duplicate pages, deduplicate revisions and sort them by timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife import schemas
from editlife.functions.aggregates import struct_fields, min_row_by
from editlife.operators.groups import Groups
from editlife.operators.partitioning import source_bytes
from editlife.plans.ingest.conversion import flatten_stored_revisions
from editlife.plans.scoring.revisions import (
    REVISION_KEY,
    measure_texts,
    explode_revisions,
)
from editlife.plans.store.nesting import ROW_BYTES, nest_revisions
from editlife.reporting import RunReport
from editlife.session import session_settings
from editlife.sources.folders import materialize, scratch_scope
from editlife.sources.page_store import PageStore

MISSING_ID = "without_id"

# Text compresses less well in a shuffle than in storage, so it can grow by up to about this factor.
_PARTITIONS_PER_FILE = 8

# Deduplication keeps the copy of a revision that sorts first by these columns.
_DEDUP_ORDER = ["saved_at", "username", "ip", "parent_id", "text"]


def compact_pages(pages: DataFrame, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Compact pages with a non-null id, taking the namespace and title from the row with the highest revision id."""
    pages_with_id = pages.filter(F.col("id").isNotNull())
    newest_first = F.bitwise_not(F.array_max("revision.id"))
    page_metadata = materialize(
        pages_with_id.select(
            F.col("id").alias("page_id"), newest_first.alias("age"), "ns", "title"
        )
        .groupBy("page_id")
        .agg(min_row_by(["age", "ns", "title"]).alias("row"))
        .select(
            "page_id",
            *struct_fields("row", ["ns", "title"]),
            F.col("row.lacks_age").alias("is_empty")
        )
    )
    revision = F.col("revision")
    revisions = explode_revisions(pages_with_id, text=True).select(
        "page_id",
        revision["id"].alias("revision_id"),
        revision["parentid"].alias("parent_id"),
        revision["timestamp"].alias("saved_at"),
        "revision.contributor.*",
        revision["text"].alias("text"),
    )

    def deduplicate_and_nest(df: DataFrame, groups: Groups) -> DataFrame:
        deduplicated = (
            groups.gathered(df)
            .groupBy(*REVISION_KEY)
            .agg(min_row_by(_DEDUP_ORDER).alias("copy"))
        )
        contributor = F.struct("copy.ip", "copy.username").alias("contributor")
        value_columns = struct_fields("copy", ["parent_id", "saved_at", "text"])
        nested = nest_revisions(
            deduplicated.select(*REVISION_KEY, contributor, *value_columns),
            groups,
            row_bytes,
        )
        return groups.join(
            nested, page_metadata, "left", spread_by=F.col("first_position")
        )

    histories = measure_texts(pages_with_id).split(
        revisions.filter(F.col("revision_id").isNotNull()), deduplicate_and_nest
    )
    merged = histories.unionByName(
        page_metadata.filter("is_empty"), allowMissingColumns=True
    )
    return merged.withColumnRenamed("page_id", "id").select(
        *schemas.PAGE.names, "first_position"
    )


def compact_store(
    source: PageStore,
    target: PageStore,
    file_size: str = "256m",
    row_bytes: int = ROW_BYTES,
) -> RunReport:
    """Overwrite ``target`` with the compacted pages of ``source``. The two may be the same store.

    The text of non-skewed pages is shuffled once. The shuffle starts with more partitions than output files, and
    adaptive query execution coalesces them so that each task, and thus each file, gets about ``file_size`` of
    shuffle data.
    """
    report = RunReport("compact")
    pages = source.pages(text=True)
    file_bytes = (
        source.spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            file_size
        )
    )
    num_partitions = (
        source.spark.sparkContext.defaultParallelism
        + _PARTITIONS_PER_FILE * source_bytes(pages) // file_bytes
    )
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    with report.stage("compact"), scratch_scope(), session_settings(
        source.spark, aqe_settings
    ):
        target.replace(
            compact_pages(pages, row_bytes),
            **{MISSING_ID: pages.filter(F.col("id").isNull())}
        )
    return report


def read_compacted_revisions(store: PageStore) -> DataFrame:
    """Read a compacted store as one row per revision, with its position in the page's full history."""
    revisions = flatten_stored_revisions(
        store.pages(text=True, extra="first_position long"), F.col("first_position")
    )
    return revisions.select(
        *REVISION_KEY, *(name for name in revisions.columns if name not in REVISION_KEY)
    )
