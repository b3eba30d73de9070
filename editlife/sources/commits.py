"""Atomic commits on plain Parquet folders.

Each attempt writes to its own folder and is committed only once its marker file exists. Nothing is renamed or
overwritten, so commits are also atomic on object stores, and an interrupted run leaves earlier results intact.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from editlife.sources.folders import OwnFolder, exists, make_folder, list_folder, touch

_MARKER_FOLDER = "_finished"


def pin_parameter(spark: SparkSession, root: str, name: str, value: int) -> None:
    """Record a parameter that the state under ``root`` depends on, and raise if resumed with a different value."""
    prefix = f"_{name}-"
    pinned_values = [
        entry.removeprefix(prefix)
        for entry in list_folder(spark, root)
        if entry.startswith(prefix)
    ]
    if not pinned_values:
        touch(spark, f"{root}/{prefix}{value}")
    elif pinned_values != [str(value)]:
        raise ValueError(
            f"{root} was begun with {name} {pinned_values[0]}; choose a new folder for {value}"
        )


class CommitLog:
    """Tracks labelled commits under one root, such as the shards of a conversion or the stages of a run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, OwnFolder] = {}

    def in_use(self) -> bool:
        """Return whether the log has been initialized, which distinguishes its root from a plain folder of files."""
        return exists(self.spark, f"{self.root}/{_MARKER_FOLDER}")

    def begin(self) -> None:
        make_folder(self.spark, f"{self.root}/{_MARKER_FOLDER}")

    def finished(self) -> dict[str, str]:
        """Return a mapping of committed labels to their folders, sorted by label."""
        markers = list_folder(self.spark, f"{self.root}/{_MARKER_FOLDER}")
        return {
            marker.rpartition("--")[0]: f"{self.root}/{marker}" for marker in markers
        }

    def once(self, label: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new folder unless ``label`` is already committed. Return the label's folder."""
        committed_folder = self.finished().get(label)
        if committed_folder:
            return committed_folder
        self.begin()
        folder = OwnFolder(self.spark, self.root, label)
        write_fn(folder.path)
        touch(self.spark, f"{self.root}/{_MARKER_FOLDER}/{folder.name}")
        self._written[label] = folder
        return folder.path

    def discard_own(self, keep: Collection[str]) -> None:
        """Delete the folders this instance wrote, except for labels in ``keep``. Markers remain as commit history."""
        for label in self._written.keys() - keep:
            self._written.pop(label).remove()


class VersionedTable:
    """A table that is overwritten atomically. Readers see the previous version until the next one is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self._commits = CommitLog(spark, root)

    def current(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return next(reversed(self._commits.finished().values()), None)

    def add(self, write_fn: Callable[[str], object]) -> str:
        return self._commits.once(
            f"version-{len(self._commits.finished()) + 1:08d}", write_fn
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as the current version and return a DataFrame that reads them back."""
        return rows.sparkSession.read.schema(rows.schema).parquet(
            self.add(rows.write.parquet)
        )
