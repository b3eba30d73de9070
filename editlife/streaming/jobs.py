"""Stream readers and base classes for the streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from editlife import schemas
from editlife.operators.lookups import Spans
from editlife.plans.scoring.revisions import select_feed_edits
from editlife.session import session_settings
from editlife.sources.batch_table import BatchTable, appended, upsert_by_key
from editlife.sources.folders import is_file, materialize, scratch_scope
from editlife.sources.page_xml import find_document_table, to_page_files

# Maximum input size per micro-batch.
BATCH_BYTES = 8 * 1024**3

# State is never evicted, so keep it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query reads these settings from the session at startup, so job starts are serialized across threads.
_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the revision feed's Parquet files as a stream."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.FEED_REVISION)
        .parquet(_to_stream_path(spark, path))
    )


def read_arriving_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``page_xml`` from splitter output or XML files. XML input adds a ``path`` column."""
    reader = _create_stream_reader(spark, files_per_batch)
    table_path = find_document_table(spark, path)
    if table_path:
        return reader.schema(schemas.PAGE_FILE).parquet(
            _to_stream_path(spark, table_path)
        )
    return to_page_files(reader.text(path, wholetext=True))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file, since file streams require a folder or a glob."""
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``1 minute``; without one, process the available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
        )
        with _START_LOCK, session_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class EditJob(StreamJob):
    """Base class for jobs that store deduplicated article edits and merge each batch's changes into a result table.

    Rows count no matter how late they arrive, so state can never be evicted. Edits are therefore kept in sorted
    Parquet parts instead of a state store. Each batch reads only the ranges it needs and uses batch joins and
    aggregations, which allow hot keys to be split.
    """

    # Schema of the stored edits, and the column used to look them up.
    held_columns: str
    held_by = "start_epoch"
    # Result schema and upsert keys. Without keys, the table is append-only.
    columns: str
    keys: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        sort_cols = list(dict.fromkeys([self.held_by, "revision_id"]))
        self.held = BatchTable(
            spark, f"{self.root}/edits", self.held_columns, sorted_by=sort_cols
        )
        merge_strategy = upsert_by_key(*self.keys) if self.keys else appended
        self.table = BatchTable(
            spark, f"{self.root}/table", self.columns, merge_strategy, self.sorted_by
        )

    def used(self, edits: DataFrame) -> DataFrame:
        """Select the article edits relevant to this job. The result must include all ``held_columns``."""
        return edits

    @abstractmethod
    def changes(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        """Return the rows to merge into the result table, given the edits first seen in this batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        edits = self.used(select_feed_edits(stream)).select(
            *StructType.fromDDL(self.held_columns).names
        )
        return edits.writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        return self.table.read()

    def apply(self, edits: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            new_edits = insert_new_revisions(self.held, batch_no, edits, self.held_by)
            self.table.merge(batch_no, lambda: self.changes(batch_no, new_edits))


def insert_new_revisions(
    table: BatchTable, batch_no: int, edits: DataFrame, sort_col: str
) -> DataFrame:
    """Deduplicate revisions, insert those not already in ``table``, and return the inserted rows as stored.

    A redelivered row matches the original in every column, so only the matching ``sort_col`` ranges are searched.
    """

    def find_new_revisions() -> DataFrame:
        deduped = edits.dropDuplicates(["revision_id"])
        if table.is_first(batch_no):
            return deduped
        deduped = materialize(deduped)
        existing = table.read(batch_no).filter(
            Spans.covering(deduped, sort_col).meet(sort_col)
        )
        return deduped.join(
            existing.select("revision_id").join(deduped, "revision_id", "semi"),
            "revision_id",
            "anti",
        )

    return table.merge(batch_no, find_new_revisions)


class UpsertJob(StreamJob):
    """Base class for streaming aggregations that upsert updated rows into a table by ``keys`` after every batch."""

    columns: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = BatchTable(
            spark, f"{self.root}/table", self.columns, upsert_by_key(*self.keys)
        )

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame: ...

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.rows(stream).writeStream.outputMode("update").foreachBatch(self._merge)
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _merge(self, updates: DataFrame, batch_no: int) -> None:
        if batch_no in self._table.batches():
            # This batch was committed before a restart, but it must still run for Spark's state store to advance.
            updates.write.format("noop").mode("append").save()
        else:
            self._table.merge(batch_no, updates)
