"""Data quality checks for issues that distort lifetimes: duplicates, missing timestamps and broken parent links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import DUMP_TIME
from editlife.functions.epochs import epoch_seconds
from editlife.operators.groups import salted_join
from editlife.plans.scoring.revisions import explode_revisions
from editlife.sources.folders import materialize

_ANOMALY_COLUMNS = ["undated", "after_dump", "orphans", "backdated"]


def audit_histories(pages: DataFrame, dump_time: int = DUMP_TIME) -> DataFrame:
    """Return audit counts per page id across all its stored rows. Rows with a null id are grouped as one page."""
    # Wrap the id in a struct to make the join key null-safe.
    page_key = F.struct(F.col("page_id")).alias("page")
    saved_at = F.col("revision.timestamp")
    parent_links = materialize(
        explode_revisions(pages)
        .filter(F.col("revision.id").isNotNull())
        .groupBy(
            page_key,
            F.col("revision.id").alias("revision_id"),
            F.col("revision.parentid").alias("parent_id"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.min(saved_at).alias("earliest"),
            F.max(saved_at).alias("latest"),
            F.bool_or(saved_at.isNull()).alias("undated"),
        )
    )
    parents = parent_links.groupBy("page", F.col("revision_id").alias("parent_id")).agg(
        F.max("latest").alias("parent_saved"), F.lit(True).alias("has_parent")
    )
    revision_anomalies = (
        salted_join(parent_links, parents, ["page", "parent_id"], "left")
        .groupBy("page", "revision_id")
        .agg(
            (F.sum("copies") - 1).alias("repeats"),
            F.bool_or("undated").alias("undated"),
            (epoch_seconds(F.max("latest")) > dump_time).alias("after_dump"),
            F.bool_or(
                F.col("parent_id").isNotNull() & F.col("has_parent").isNull()
            ).alias("orphans"),
            F.bool_or(F.col("earliest") < F.col("parent_saved")).alias("backdated"),
        )
        .select(
            "page.page_id",
            "repeats",
            *(F.col(name).cast("long") for name in _ANOMALY_COLUMNS)
        )
    )
    forks = (
        parent_links.filter(F.col("parent_id").isNotNull())
        .groupBy("page", "parent_id")
        .count()
        .filter(F.col("count") > 1)
        .select("page.page_id", F.lit(1).alias("forks"))
    )
    row_counts = pages.select(
        F.col("id").alias("page_id"),
        F.lit(1).alias("page_rows"),
        F.array_size("revision.id").alias("revisions"),
    )
    all_counts = row_counts.unionByName(
        revision_anomalies, allowMissingColumns=True
    ).unionByName(forks, allowMissingColumns=True)
    count_columns = ["page_rows", "revisions", "repeats", *_ANOMALY_COLUMNS, "forks"]
    return all_counts.groupBy("page_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )
