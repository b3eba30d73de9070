"""Tables updated incrementally in numbered batches, at a cost proportional to batch size rather than table size.

Each batch writes only its changes, and the resulting parts are merged on read. Parts are compacted in size tiers,
so a row is rewritten only a logarithmic number of times. A batch number that was already applied is skipped, which
makes writes idempotent across job restarts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editlife.functions.aggregates import struct_fields
from editlife.sources.commits import CommitLog
from editlife.sources.folders import read_folders

TOMBSTONE_COLUMN = "is_removed"
_BATCH_COLUMN = "batch_no"

# Small Parquet pages, since a page is the minimum that a lookup in a sorted part has to read.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": "65536",
}

# Reduces the changes from consecutive batches to an equivalent set of changes.
MergeStrategy = Callable[[DataFrame], DataFrame]


def appended(changes: DataFrame) -> DataFrame:
    """Keep every row (the append-only merge strategy)."""
    return changes


def upsert_by_key(*keys: str) -> MergeStrategy:
    """Return a strategy that keeps the latest row per key. ``is_removed`` deletes a key, and null is a valid key."""

    def merge_changes(changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes.columns if name not in (*keys, _BATCH_COLUMN)
        ]
        latest_df = changes.groupBy(*keys).agg(
            F.max_by(F.struct(*value_columns), _BATCH_COLUMN).alias("latest")
        )
        return latest_df.select(*keys, *struct_fields("latest", value_columns))

    return merge_changes


def sum_by_key(*keys: str) -> MergeStrategy:
    """Return a strategy that sums each key's values across batches."""

    def merge_changes(changes: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in changes.columns
            if name not in (*keys, _BATCH_COLUMN, TOMBSTONE_COLUMN)
        ]
        return changes.groupBy(*keys, TOMBSTONE_COLUMN).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return merge_changes


class BatchTable:
    """A merge-on-read table under ``root`` with the given schema, whose batches are combined by ``merge_strategy``.

    If ``sorted_by`` is set, a filter on the first sort column can skip most of the files in each part.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_ddl: str,
        merge_strategy: MergeStrategy = appended,
        sorted_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._commits = CommitLog(spark, root)
        self._columns = StructType.fromDDL(schema_ddl).names
        self._stored_schema = StructType.fromDDL(
            f"{schema_ddl}, {TOMBSTONE_COLUMN} boolean, {_BATCH_COLUMN} long"
        )
        self._fold = merge_strategy
        self._sorted_by = sorted_by
        self._snapshot_every = snapshot_every

    def batches(self) -> list[int]:
        """Return the numbers of all applied batches in ascending order."""
        return sorted(
            {_parse_part_label(label)[0] for label in self._commits.finished()}
        )

    def is_first(self, batch_no: int) -> bool:
        """Return True if no earlier batch has been applied."""
        return batch_no <= min(self.batches(), default=batch_no)

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``.

        ``prefilter`` filters the stored changes before they are merged, so reading a few keys does not shuffle the
        whole table. If it keeps a change for a key, it must also keep all later ones. It is not called if there are
        no stored changes. Any columns it adds through a join are merged and returned like the table's own.
        """
        parts = self._live_parts(before)
        stored_df = self._stored(list(parts.values()))
        if prefilter and parts:
            stored_df = prefilter(stored_df)
        extra_columns = [
            name for name in stored_df.columns if name not in self._stored_schema.names
        ]
        return (
            (self._fold(stored_df) if len(parts) > 1 else stored_df)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .select(*self._columns, *extra_columns)
        )

    def appended_since(self, first_batch: int, before: int) -> DataFrame:
        """Return the rows of batches in ``[first_batch, before)``, plus any older rows compacted with them."""
        folders = [
            folder
            for label, folder in self._live_parts(before).items()
            if _parse_part_label(label)[0] >= first_batch
        ]
        return self._stored(folders).select(*self._columns)

    def merge(
        self, batch_no: int, changes: DataFrame | Callable[[], DataFrame]
    ) -> DataFrame:
        """Apply a batch with at most one row per key and return it as stored. Batch numbers must increase.

        ``changes`` may be a callable, which is not invoked if the batch has already been applied.
        """
        applied_batches = self.batches()
        if batch_no in applied_batches:
            folder = self._commits.finished()[_format_part_label(batch_no, 1)]
        elif applied_batches and batch_no < applied_batches[-1]:
            raise ValueError(
                f"batch {batch_no} comes after batch {applied_batches[-1]}; batch numbers have to rise"
            )
        else:
            folder = self._write(
                batch_no, 1, changes if isinstance(changes, DataFrame) else changes()
            )
        self._merge_tier(
            batch_no, 1 + sum(applied_no < batch_no for applied_no in applied_batches)
        )
        return self._stored([folder]).select(*self._columns)

    def _merge_tier(self, batch_no: int, applied_count: int) -> None:
        """Compact the last N batches, where N is the largest power of ``snapshot_every`` dividing ``applied_count``."""
        tier_size = 1
        while applied_count % (tier_size * self._snapshot_every) == 0:
            tier_size *= self._snapshot_every
        source_folders = _pop_last_parts(self._live_parts(batch_no + 1), tier_size)
        if len(source_folders) > 1:
            self._write(batch_no, tier_size, self._fold(self._stored(source_folders)))
            # Retain the source parts until the next compaction, since in-flight readers may still be using them.
            retained_labels = {
                *self._live_parts(batch_no),
                _format_part_label(batch_no, 1),
                *self._live_parts(None),
            }
            self._commits.discard_own(keep=retained_labels)

    def _write(self, batch_no: int, num_batches: int, df: DataFrame) -> str:
        is_removed = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        output_df = df.select(
            *self._columns,
            is_removed.alias(TOMBSTONE_COLUMN),
            F.lit(batch_no).cast("long").alias(_BATCH_COLUMN),
        )
        writer = (
            output_df.sort(*self._sorted_by).write.options(**_SMALL_PAGE_OPTIONS)
            if self._sorted_by
            else output_df.write
        )
        return self._commits.once(
            _format_part_label(batch_no, num_batches), writer.parquet
        )

    def _live_parts(self, before: int | None) -> dict[str, str]:
        parts: dict[str, str] = {}
        for label, folder in self._commits.finished().items():
            last_batch, num_batches = _parse_part_label(label)
            if before is None or last_batch < before:
                if num_batches > 1:
                    _pop_last_parts(parts, num_batches)
                parts[label] = folder
        return parts

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self._spark, self._stored_schema, folders)


def _pop_last_parts(parts: dict[str, str], num_batches: int) -> list[str]:
    """Pop the trailing parts that cover ``num_batches`` batches and return their folders."""
    folders = []
    while num_batches > 0:
        label, folder = parts.popitem()
        folders.append(folder)
        num_batches -= _parse_part_label(label)[1]
    return folders


def _format_part_label(last_batch: int, num_batches: int) -> str:
    """Return the label of the part covering ``num_batches`` batches up to and including ``last_batch``."""
    return f"batch-{last_batch:012d}-of-{num_batches:012d}"


def _parse_part_label(label: str) -> tuple[int, int]:
    _, last_batch, _, num_batches = label.split("-")
    return int(last_batch), int(num_batches)
