"""Repartitioning based on input size."""

import math

from pyspark.sql import DataFrame

# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 96 * 1024


def source_bytes(df: DataFrame) -> int:
    """Return the size of the source files of ``df`` without running a job. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def spread(df: DataFrame, enough_per_core: int) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if its sources have under ``enough_per_core`` bytes per core.

    Edit histories compress so well that a single file split can take minutes to parse. Large inputs already have
    enough splits and are returned unchanged, so the shuffle size is bounded by the cluster size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = source_bytes(df)
    num_partitions = min(num_cores, math.ceil(input_bytes / _MIN_TASK_BYTES))
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < num_cores * enough_per_core
        else df
    )
