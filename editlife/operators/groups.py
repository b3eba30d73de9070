"""Skew-aware windows and joins.

One page can account for a third of a wiki's revisions and one bot for a third of its edits. Spark assigns each window
partition and each join key to a single task. ``Groups.measure`` detects these hot keys from a sample; ``scan`` and
``join`` then distribute them over many tasks. Sampling affects only the partitioning, never the result. Without hot
keys, the plan is a plain window or join.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.operators.partitioning import source_bytes
from editlife.operators.running import AFTER, BEFORE, WindowFrames, WindowCalculation
from editlife.sources.folders import materialize

# Groups with at most this many rows are never split.
MIN_HOT_ROWS_SETTING = "spark.editlife.minHotRows"
_MIN_HOT_ROWS = 20_000

# Assumed size of a stored row, used to skip sampling when the files are too small to contain a hot group.
_STORED_ROW_BYTES = 32

# A hot group has more rows than an average partition. With at most _MAX_SHARES partitions there are at most that many
# hot keys and about _SLICES_PER_PARTITION times as many slices, which bounds everything collected or broadcast here.
_MIN_SHARES, _MAX_SHARES = 8, 4096
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

_KEY = "_key"
_SLICE = "_slice"
_SIDE = "_side"
_TIE = "_tie"
_CUTS = "_cuts"
_SALT = "_salt"


@dataclass(frozen=True)
class Groups:
    """Skew profile of rows grouped by ``keys``. By default, no group is hot."""

    keys: tuple[str, ...]
    # Number of slices per hot key hash. Each slice has about ``slice_rows`` rows.
    slices: Mapping[int, int] = field(default_factory=dict)
    slice_rows: int = 1
    # Hot key values, if the key is a single bigint id. Filtering on them enables Parquet row group pruning.
    hot_ids: Sequence[int | None] = ()
    # Whether the non-hot groups have been filtered out of the rows.
    only_hot: bool = False
    # Actual rows per slice by key hash, for groups measured with a ``weight``.
    weighed_slice_rows: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, rows: DataFrame, *keys: str, weight: Column | None = None
    ) -> "Groups":
        """Detect hot keys in one pass over the key columns. Without keys, all rows form one group that is always hot.

        The result is valid for any DataFrame with the same key columns and no larger groups, so measure the cheapest
        one available and reuse it. With a ``weight``, each row counts as that many rows and sampling is disabled.
        """
        spark = rows.sparkSession
        min_hot_rows = _min_hot_rows(spark)
        partition_count = _clamped_partition_count(spark)
        if not keys:
            slice_count = partition_count * _SLICES_PER_PARTITION
            return cls(
                keys, {0: slice_count}, rows.count() // slice_count + 1, only_hot=True
            )
        if source_bytes(rows) < min_hot_rows * _STORED_ROW_BYTES:
            return cls(keys)

        is_id_key = [dtype for _, dtype in rows.select(*keys).dtypes] == ["bigint"]
        sample_rate = (
            min(1.0, _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE / min_hot_rows)
            if weight is None
            else 1.0
        )
        columns = (
            _key_hash(keys),
            F.col(keys[0]) if is_id_key else F.lit(0),
            F.lit(1) if weight is None else weight,
        )
        largest_groups = (
            rows.select(*columns)
            .toDF("hash", "id", "weight")
            .sample(sample_rate, seed=1)
            .rollup("hash")
            .agg(
                (F.sum("weight") / sample_rate).alias("size"),
                F.count("*").alias("rows"),
                F.first("id").alias("id"),
            )
            .filter(F.col("size") > min_hot_rows)
            .orderBy(F.desc("size"))
            .take(partition_count + 1)
        )
        hot_threshold = max(
            [
                min_hot_rows,
                *(
                    group.size / partition_count
                    for group in largest_groups
                    if group.hash is None
                ),
            ]
        )
        hot_groups = [
            group
            for group in largest_groups
            if group.hash is not None and group.size > hot_threshold
        ]
        slice_rows = math.ceil(hot_threshold / _SLICES_PER_PARTITION)
        slices = {
            group.hash: math.ceil(group.size / slice_rows) for group in hot_groups
        }
        slice_rows_by_hash = {
            group.hash: math.ceil(group.rows / slices[group.hash])
            for group in hot_groups
            if weight is not None
        }
        return cls(
            keys,
            slices,
            slice_rows,
            [group.id for group in hot_groups if is_id_key],
            weighed_slice_rows=slice_rows_by_hash,
        )

    def split(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the hot and non-hot groups separately and union the results.

        ``transform`` must process each group independently. Non-hot rows are shuffled only once, however many scans
        it runs with the ``Groups`` it receives.
        """
        if not self._is_mixed:
            return transform(rows, self)
        is_hot = self._is_hot()
        non_hot_result = transform(rows.filter(~is_hot), Groups(self.keys))
        return non_hot_result.unionByName(
            transform(rows.filter(is_hot), replace(self, only_hot=True))
        )

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags the rows ``split`` processes with ``only_hot`` set."""
        return rows.withColumn(name, self._is_hot())

    def scan(
        self, rows: DataFrame, order: Sequence[str], **columns: WindowCalculation
    ) -> DataFrame:
        """Add window ``columns`` over each group in ascending ``order``, nulls first. Null is a valid group key."""
        if self._is_mixed:
            return self.split(
                rows, lambda subset, groups: groups.scan(subset, order, **columns)
            )
        staged = rows.withColumns(
            {name: column.value for name, column in columns.items()}
        )
        if self.only_hot:
            return self._scan_in_slices(staged, order, columns)
        return _with_window_columns(staged, WindowFrames(self.keys, order), columns)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key unless any key is hot, so that finer groupings and scans share one shuffle."""
        return rows if self.slices else rows.repartition(*self.keys)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: Column | None = None,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, salting the hot keys of ``rows``. Supports inner and left join types.

        The salt is a hash of ``spread_by`` (the whole row by default) plus the row's partition id. This separates
        exact duplicates from different partitions, and a retried task assigns the same salts.
        """
        return (
            self._salted(rows, spread_by)
            .join(self._per_salt(lookup), self._join_keys, how)
            .drop(_SALT)
        )

    @contextmanager
    def joining(self, rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that runs an inner ``join`` of the same ``rows`` against successive lookup tables.

        The rows are shuffled and sorted once, then cached. Each join shuffles only its lookup, bypassing the driver.
        Lost cache partitions are recomputed, so ``rows`` must remain readable until the context exits.
        """
        keys = self._join_keys
        cached = (
            self._salted(rows)
            .repartition(_shuffle_partition_count(rows.sparkSession), *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        try:
            # The planner only uses a cache's partitioning once the cache is populated.
            cached.count()
            yield lambda lookup: cached.join(
                self._per_salt(lookup).hint("merge"), keys
            ).drop(_SALT)
        finally:
            cached.unpersist()

    def join_both_hot(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join on keys that may be hot on either or both sides, even if the rows are exact duplicates.

        Each hot key is salted over a square grid of tasks. A left row is replicated across one grid row, and a right
        row across one grid column.
        """
        grid_size = F.ceil(F.sqrt(self._slice_count(F.col(_KEY)))).cast("int")

        def salt_and_replicate(
            rows: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = _materialize_with_tiebreaker(rows, self.keys).withColumn(
                salt_col, (F.col(_TIE) * grid_size).cast("int")
            )
            return salted.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), grid_size - 1))
            ).drop(_KEY, _TIE)

        grid_keys = [_SALT, _SLICE]
        return (
            salt_and_replicate(left, *grid_keys)
            .join(
                salt_and_replicate(right, *reversed(grid_keys)),
                [*self.keys, *grid_keys],
            )
            .drop(*grid_keys)
        )

    @property
    def _is_mixed(self) -> bool:
        return bool(self.slices) and not self.only_hot

    @property
    def _join_keys(self) -> list[str]:
        return [*self.keys, _SALT] if self.slices else list(self.keys)

    def _salted(self, rows: DataFrame, spread_by: Column | None = None) -> DataFrame:
        if not self.slices:
            return rows
        salt_count = self._slice_count(_key_hash(self.keys))
        row_hash = (
            F.xxhash64(*rows.columns) if spread_by is None else F.xxhash64(spread_by)
        )
        return rows.withColumn(
            _SALT,
            F.pmod(F.shiftright(row_hash, 1) + F.spark_partition_id(), salt_count).cast(
                "int"
            ),
        )

    def _per_salt(self, lookup: DataFrame) -> DataFrame:
        if not self.slices:
            return lookup
        return lookup.withColumn(
            _SALT,
            F.explode(
                F.sequence(F.lit(0), self._slice_count(_key_hash(self.keys)) - 1)
            ),
        )

    def _is_hot(self) -> Column:
        if not self.hot_ids:
            return _key_hash(self.keys).isin(list(self.slices))
        key = F.col(self.keys[0])
        is_hot_id = key.isNotNull() & key.isin(
            [hot_id for hot_id in self.hot_ids if hot_id is not None]
        )
        return is_hot_id | key.isNull() if None in self.hot_ids else is_hot_id

    def _slice_count(self, key_hash: Column) -> Column:
        return _lookup_by_key_hash(self.slices, key_hash, 1)

    def _scan_in_slices(
        self,
        hot_rows: DataFrame,
        order: Sequence[str],
        columns: Mapping[str, WindowCalculation],
    ) -> DataFrame:
        """Evaluate the window per slice, padded with two rows that summarize the preceding and following slices."""
        order = [*order, _TIE]
        materialized = (
            hot_rows
            if _TIE in hot_rows.columns
            else _materialize_with_tiebreaker(hot_rows, self.keys)
        )
        sliced = self._with_slice(materialized, F.struct(*order))
        group_keys = [_KEY, *self.keys]
        summaries = sliced.groupBy(*group_keys, _SLICE).agg(
            *(
                column.summary(F.col(name), F.struct(*order)).alias(name)
                for name, column in columns.items()
            )
        )
        summary_frames = WindowFrames(group_keys, [_SLICE])
        carry_values = summaries.withColumns(
            {
                name: column.carry(F.col(name), summary_frames)
                for name, column in columns.items()
            }
        )
        boundary_rows = carry_values.withColumn(
            _SIDE, F.explode(F.lit([BEFORE, AFTER]))
        ).withColumns(
            {
                name: F.when(F.col(_SIDE) == column.side, F.col(name))
                for name, column in columns.items()
            }
        )
        padded = sliced.withColumn(_SIDE, F.lit(0)).unionByName(
            boundary_rows, allowMissingColumns=True
        )
        # Set the partition count explicitly: AQE coalesces by byte size and would merge slices that compress well.
        repartitioned = padded.repartition(
            self._task_count(hot_rows.sparkSession), *group_keys, _SLICE
        )
        windowed = _with_window_columns(
            repartitioned, WindowFrames([*group_keys, _SLICE], [_SIDE, *order]), columns
        )
        return windowed.filter(F.col(_SIDE) == 0).select(*hot_rows.columns)

    def _task_count(self, spark: SparkSession) -> int:
        hot_row_count = self.slice_rows * sum(self.slices.values())
        return min(
            2 + hot_row_count // _min_hot_rows(spark), _clamped_partition_count(spark)
        )

    def _with_slice(self, hot_rows: DataFrame, sort_key: Column) -> DataFrame:
        """Assign each row a slice index by binary search over sampled quantiles of its group's sort keys."""
        slice_rows = _lookup_by_key_hash(
            self.weighed_slice_rows, F.col(_KEY), self.slice_rows
        )
        sample = (
            hot_rows.select(
                _KEY, sort_key.alias("point"), F.xxhash64(_TIE).alias("lot")
            )
            .filter(F.pmod("lot", slice_rows) < _SAMPLES_PER_SLICE)
            .orderBy("lot")
            .limit(4 * _SAMPLES_PER_SLICE * sum(self.slices.values()))
        )
        points = F.col(_CUTS)
        slice_count = self._slice_count(F.col(_KEY))
        quantiles = F.transform(
            F.sequence(F.lit(1), slice_count - 1),
            lambda i: F.get(points, (i / slice_count * F.size(points)).cast("int")),
        )
        boundaries = (
            sample.groupBy(_KEY)
            .agg(F.sort_array(F.collect_list("point")).alias(_CUTS))
            .withColumn(_CUTS, quantiles)
        )

        sliced = hot_rows.join(F.broadcast(boundaries), _KEY, "left").withColumn(
            _SLICE, F.lit(0)
        )
        for power in reversed(range(max(self.slices.values()).bit_length())):
            reaches_boundary = F.get(points, F.col(_SLICE) + (2**power - 1)) <= sort_key
            sliced = sliced.withColumn(
                _SLICE, F.col(_SLICE) + F.when(reaches_boundary, 2**power).otherwise(0)
            )
        return sliced.drop(_CUTS)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: WindowCalculation,
) -> DataFrame:
    """Detect hot keys and run ``Groups.scan``, materializing ``rows`` first so they are computed only once."""
    rows = materialize(rows) if keys else _materialize_with_tiebreaker(rows, keys)
    return Groups.measure(rows, *keys).scan(rows, order, **columns).drop(_KEY, _TIE)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run ``Groups.join``. This reads ``rows`` twice, so they should be cheap to read."""
    return Groups.measure(rows, *keys).join(rows, lookup, how)


def _min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))


def _shuffle_partition_count(spark: SparkSession) -> int:
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(partitions) if partitions.isdigit() else 0,
        spark.sparkContext.defaultParallelism,
    )


def _clamped_partition_count(spark: SparkSession) -> int:
    return min(max(_shuffle_partition_count(spark), _MIN_SHARES), _MAX_SHARES)


def _materialize_with_tiebreaker(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the key hash and a random tiebreaker for exact duplicates. Materializing keeps it stable across retries."""
    return materialize(rows.withColumns({_KEY: _key_hash(keys), _TIE: F.rand()}))


def _lookup_by_key_hash(
    values_by_hash: Mapping[int, int], key_hash: Column, default: int
) -> Column:
    if not values_by_hash:
        return F.lit(default)
    lookup_map = F.map_from_arrays(
        F.lit(list(values_by_hash)).cast("array<long>"),
        F.lit(list(values_by_hash.values())),
    )
    return F.coalesce(F.try_element_at(lookup_map, key_hash), F.lit(default))


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def _with_window_columns(
    rows: DataFrame, frames: WindowFrames, columns: Mapping[str, WindowCalculation]
) -> DataFrame:
    return rows.withColumns(
        {name: column.window(F.col(name), frames) for name, column in columns.items()}
    )
