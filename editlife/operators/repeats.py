"""Deduplication of incoming batches against existing records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from editlife.operators.partitioning import source_bytes
from editlife.sources.folders import materialize

# Up to this table-to-batch size ratio, shuffling both sides is cheap enough to skip prefiltering.
_COMPARABLE_SIZE_RATIO = 4


def find_new_records(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key in ``batch`` that is not in ``existing``.

    A plain anti join would shuffle all existing keys for every small batch. Instead, a small batch is materialized
    so that Spark knows its size and can choose to broadcast its keys. Only matching existing keys are then shuffled.
    """
    keys = list(keys)
    deduplicated = batch.dropDuplicates(keys)
    existing_keys = existing.select(*keys)
    if source_bytes(existing) > _COMPARABLE_SIZE_RATIO * source_bytes(batch):
        deduplicated = materialize(deduplicated)
        existing_keys = existing_keys.join(deduplicated, keys, "semi")
    return deduplicated.join(existing_keys, keys, "anti")
