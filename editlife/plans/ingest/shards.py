"""Convert page files in shards, so a long-running conversion can be interrupted and resumed."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.plans.ingest.conversion import add_files
from editlife.reporting import RunReport
from editlife.session import run_concurrently
from editlife.sources.folders import materialize, scratch_scope
from editlife.sources.page_store import PageStore
from editlife.sources.page_xml import find_document_table, read_page_files

# Files are sharded by the trailing digit of their name.
SHARDS = range(10)


def shard_name(shard: int) -> str:
    return f"shard-{shard}"


def with_shard(files: DataFrame) -> DataFrame:
    """Add the ``shard`` column, which is null if the file name does not end in a digit."""
    return files.withColumn(
        "shard", F.regexp_extract("file_name", r"[0-9]\z", 0).try_cast("int")
    )


def convert_shards(
    spark: SparkSession,
    source: str,
    output: str,
    shards: Iterable[int] = SHARDS,
    max_concurrency: int = 4,
) -> RunReport:
    """Convert the shards not yet committed to the store, up to ``max_concurrency`` at a time.

    Committed shards are left untouched. Partial output from an interrupted run is never read; the shard is rewritten.
    """
    store = PageStore(spark, output)
    report = RunReport("convert shards")
    store.prepare()
    committed_parts = store.parts()
    pending_shards = [
        shard for shard in shards if shard_name(shard) not in committed_parts
    ]
    report.record(
        {"finished before": sorted(committed_parts), "to convert": pending_shards}
    )
    with scratch_scope():
        files = with_shard(read_page_files(spark, source)).filter(
            F.col("shard").isin(pending_shards)
        )
        if pending_shards and find_document_table(spark, source):
            # Individual files are pruned by name, but a table would need a full scan for every shard.
            files = materialize(files, "shard")

        def convert_shard(shard: int) -> None:
            add_files(
                files.filter(F.col("shard") == shard), store, shard_name(shard), report
            )

        run_concurrently(spark, convert_shard, pending_shards, max_concurrency)
    return report


def summarize_shards(files: DataFrame, store: PageStore) -> DataFrame:
    """Return input and output counts per shard. Stored pages plus rejected files must equal the input file count."""
    dfs = [
        store.spark.range(len(SHARDS)).select(F.col("id").cast("int").alias("shard")),
        with_shard(files).select("shard", F.lit(1).alias("files")).dropna(),
    ]
    for shard in SHARDS:
        shard_col = F.lit(shard).alias("shard")
        part_name = shard_name(shard)
        dfs.append(
            store.set_aside(part=part_name).select(
                shard_col, F.lit(1).alias("rejected")
            )
        )
        dfs.append(
            store.pages(part=part_name).select(
                shard_col,
                F.lit(1).alias("pages"),
                F.array_size("revision.id").alias("revisions"),
                "id",
            )
        )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.groupBy("shard").agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ["files", "rejected", "pages", "revisions"]
        ),
        F.min("id").alias("min_page_id"),
        F.max("id").alias("max_page_id"),
    )
