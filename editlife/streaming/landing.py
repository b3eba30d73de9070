"""Streaming ingestion of page files into the page store, and of the revision feed into daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from editlife import schemas
from editlife.functions.aggregates import count_where
from editlife.functions.epochs import HOUR, epoch_seconds, utc_date
from editlife.operators.repeats import find_new_records
from editlife.plans.ingest.conversion import add_files, reconcile_source_documents
from editlife.reporting import RunReport
from editlife.sources.folders import exists, list_folder, read_folders, scratch_scope
from editlife.sources.page_store import SOURCE_COLUMN, PageStore
from editlife.sources.page_xml import with_empty_files
from editlife.streaming.jobs import StreamJob

_LANDING_SCHEMA = StructType(list(schemas.FEED_REVISION)).add("edit_day", "date")


class PageFileConversion(StreamJob):
    """Convert page files as they arrive. Each batch writes its pages and rejects as one part of ``store``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = PageStore(spark, f"{self.root}/store")
        self.store.prepare()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def convert_batch(files: DataFrame, batch_no: int) -> None:
            if "path" in files.columns:
                files = with_empty_files(files, self._listed(batch_no), files)
            add_files(
                files, self.store, f"batch-{batch_no}", RunReport("convert stream")
            )

        return stream.writeStream.foreachBatch(convert_batch)

    def _listed(self, batch_no: int) -> DataFrame:
        """Read the ``path`` of each file in a batch from Spark's file source metadata log."""
        log_path = f"{self.root}/progress/sources/0/{{{batch_no},{batch_no}.compact}}"
        return (
            self.spark.read.schema("path string, batchId long")
            .json(log_path)
            .filter(F.col("batchId") == batch_no)
        )

    def result(self) -> DataFrame:
        is_stored = (F.col("status") == "stored").alias("accepted")
        reconciled = reconcile_source_documents(self.store, text=False)
        return reconciled.select(
            F.col(SOURCE_COLUMN).alias("file_name"),
            is_stored,
            "page_id",
            "ns",
            "title",
            "revisions",
            "last_epoch",
        )


class FeedLanding(StreamJob):
    """Write full revisions to ``revisions/edit_day=...``, and those without a date to ``undated``.

    A redelivered row has the same edit day as the original, so a batch is deduplicated only against the partitions it
    touches. This needs no state beyond the output and is idempotent: a retried batch appends only the missing rows.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._land)

    def landed(self) -> DataFrame:
        """Return all ingested revisions, with a null ``edit_day`` for undated ones."""
        return self._read("revisions").unionByName(self._read("undated"))

    def result(self) -> DataFrame:
        """Return revision counts and arrival delay statistics per edit day."""
        delay = epoch_seconds(F.col("published_at")) - epoch_seconds(F.col("edited_at"))
        return (
            self.landed()
            .groupBy("edit_day")
            .agg(
                F.count("*").alias("revisions"),
                F.count_distinct("page_id").alias("pages"),
                count_where(delay > HOUR).alias("late_revisions"),
                F.max(delay).alias("max_delay"),
            )
        )

    def _land(self, batch: DataFrame, _: int) -> None:
        day = F.col("edit_day")
        batch = batch.withColumn(
            "edit_day", utc_date(epoch_seconds(F.col("edited_at")))
        )
        days = {row[0] for row in batch.select(day.cast("string")).distinct().collect()}
        base_path = f"{self.root}/revisions"
        partition_paths = [
            f"{base_path}/{name}"
            for name in list_folder(self.spark, base_path)
            if name.removeprefix("edit_day=") in days
        ]
        with scratch_scope():
            existing = read_folders(self.spark, schemas.FEED_REVISION, partition_paths)
            # Rebalance so a small partition gets one file while a large one is still split across many tasks.
            dated = find_new_records(
                batch.filter(day.isNotNull()), existing, ["revision_id"]
            ).hint("rebalance", "edit_day")
            dated.write.mode("append").partitionBy("edit_day").parquet(base_path)
            if None in days:
                undated = find_new_records(
                    batch.filter(day.isNull()), self._read("undated"), ["revision_id"]
                )
                undated.write.mode("append").parquet(f"{self.root}/undated")

    def _read(self, name: str) -> DataFrame:
        folder = f"{self.root}/{name}"
        return read_folders(
            self.spark, _LANDING_SCHEMA, [folder] if exists(self.spark, folder) else []
        )
