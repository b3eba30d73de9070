"""Folder operations on any file system that Spark supports, and scratch space in the cluster's shared folder."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editlife.session import is_single_process, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# One row can hold megabytes of text. By default, Parquet would buffer 100 rows before checking their size.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "1000",
}

_scoped_folders: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "scoped_folders", default=None
)
_folder_by_dataframe: "WeakKeyDictionary[DataFrame, OwnFolder]" = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists; choose a new output folder")


class OwnFolder:
    """A uniquely named folder owned by this run. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}--{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is single-process."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` ends or else on application exit."""
    return _create_scratch_folder(spark, purpose).path


def _create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    folder = OwnFolder(spark, shared_folder(spark), f"editlife-{purpose}")
    make_folder(spark, folder.path)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet folders as one DataFrame. With no folders, return one that the optimizer knows is empty."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def materialize(
    rows: DataFrame, *folder_columns: str, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage, partitioning by ``folder_columns`` for partition pruning.

    The rows are written as Parquet to the shared folder. This survives executor loss, allows column pruning in later
    passes, and gives the planner an actual size for broadcast decisions. Later aggregations and joins on the
    ``bucket_by`` columns need no shuffle.
    """
    folder = _create_scratch_folder(rows.sparkSession, "rows")
    path = f"{folder.path}/data"
    if bucket_by:
        materialized_df = _materialize_bucketed(rows, path, bucket_by, folder_columns)
    else:
        rows.write.options(**LARGE_ROW_OPTIONS).parquet(
            path, partitionBy=list(folder_columns) or None, compression="zstd"
        )
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def _materialize_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], folder_columns: Sequence[str]
) -> DataFrame:
    """Write ``rows`` with one bucket per shuffle partition, and read them back.

    Spark reads bucketing metadata only from a catalog table. Since partitions are discovered from ``path`` rather
    than the catalog, the entry is needed only until the table has been opened. Dropping it leaves the files intact.
    """
    spark = rows.sparkSession
    table_name = f"editlife_rows_{uuid4().hex}"
    writer = rows.write.options(**LARGE_ROW_OPTIONS).bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    try:
        with session_settings(
            spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=list(folder_columns) or None,
                path=path,
                compression="zstd",
            )
            return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let tasks that write at most ``folders`` output partitions keep a file open for each instead of sorting.

    The choice is made at execution time rather than planning time, so a write in another thread stays correct even
    if this context exits between the two.
    """
    with (
        session_settings(spark, {"spark.sql.optimizer.plannedWrite.enabled": "false"}),
        session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
        ),
    ):
        yield


def release(*dfs: DataFrame) -> None:
    """Delete the folders backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        folder = _folder_by_dataframe.pop(df, None)
        if folder:
            folder.remove()


def materialize_with_aggregates(
    rows: DataFrame,
    *aggregates: Column,
    folder_columns: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    named_aggregates = {
        f"figure_{i}": aggregate for i, aggregate in enumerate(aggregates)
    }
    observed_df = rows.observe(
        observation,
        *(aggregate.alias(name) for name, aggregate in named_aggregates.items()),
    )
    materialized_df = materialize(observed_df, *folder_columns, bucket_by=bucket_by)
    metrics = observation.get
    return materialized_df, [metrics[name] for name in named_aggregates]
