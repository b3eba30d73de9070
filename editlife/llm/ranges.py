"""Range-partition a corpus by ``document_key``, so that processing in id order can run in parallel.

The key is the id followed by a hash of the text, so rows with duplicate or null ids are partitioned like any others.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from editlife.llm.corpus import document_key, shuffle_partition_count

_SAMPLES_PER_RANGE = 32


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def key_array(keys: Sequence[Row]) -> Column:
    """Build a constant array of document keys; see ``long_array``."""
    return F.from_json(
        F.lit(json.dumps([key.asDict() for key in keys])),
        "array<struct<doc_id long, digest long>>",
    )


def compute_range_bounds(docs: DataFrame) -> list[Row]:
    """Return ascending upper bounds that split ``docs`` into roughly equal key ranges, one per shuffle partition.

    The last bound is the maximum key. A key whose duplicates fill several ranges is the upper bound of each. Bounds
    come from a sample whose size scales with the partition count, not the corpus. It only affects load balancing.
    """
    n_docs = docs.count()
    n_partitions = shuffle_partition_count(docs.sparkSession)
    if not n_docs:
        return []
    keys_df = docs.select(document_key(), F.rand(seed=1).alias("lot"))
    sampled_keys = F.collect_list(
        F.when(F.col("lot") < n_partitions * _SAMPLES_PER_RANGE / n_docs, F.col("key"))
    )
    (sample,) = keys_df.agg(
        F.array_append(F.sort_array(sampled_keys), F.max("key"))
    ).first()
    return [
        sample[(len(sample) - 1) * i // n_partitions]
        for i in range(1, n_partitions + 1)
    ]


def with_range_partition(df: DataFrame, bounds: Sequence[Row]) -> DataFrame:
    """Add a ``range`` column: the number of ``bounds`` below the row's ``key``, found by binary search.

    Rows whose key is the upper bound of several ranges are salted across them by Spark partition id, which is stable
    across task retries.
    """
    bounds_array = key_array(bounds)
    range_id = F.col("range")
    bound_counts = Counter(bounds)
    df = df.withColumn("range", F.lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        is_above_bound = F.get(bounds_array, range_id + (2**power - 1)) < F.col("key")
        df = df.withColumn(
            "range", range_id + F.when(is_above_bound, 2**power).otherwise(0)
        )
    salt = F.spark_partition_id() % F.get(
        long_array([bound_counts[bound] for bound in bounds]), range_id
    ).cast("int")
    return df.withColumn(
        "range",
        range_id
        + F.when(F.get(bounds_array, range_id) == F.col("key"), salt).otherwise(0),
    )
