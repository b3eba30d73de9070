"""Resolve parent links to their roots by pointer jumping, which doubles the distance covered in each iteration."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where
from editlife.operators.groups import salted_join
from editlife.sources.folders import materialize, materialize_with_aggregates, release

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"

_NODE_KEYS = ["tree", "node"]

# ``reached`` is the ancestor ``depth`` links above ``node``; its parent is ``next``. ``status`` is null until resolved.
_STATE_SCHEMA = (
    "tree long, node long, reached long, depth long, next long, status string"
)


def trace_to_roots(links: DataFrame) -> DataFrame:
    """Return ``tree``, ``node``, ``root``, ``depth`` and ``status`` for each node.

    ``links`` must have unique integer ``(tree, node)`` keys and a ``parent`` column. A chain is ``rooted`` if it ends
    in a null parent and ``orphaned`` if it ends in a parent missing from its tree. A chain that runs into a cycle is
    ``cyclic`` and has a null root and depth.
    """
    sorted_links = (
        links.select("tree", "node", "parent")
        .repartitionByRange(*_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS)
    )
    state = materialize(_jump_pointers_within_batches(sorted_links))
    is_pending = F.col("status").isNull()

    # Iterate only over the nodes where a chain enters another batch; one final join then resolves the rest.
    entry_keys = (
        state.where(is_pending).select("tree", F.col("next").alias("node")).distinct()
    )
    entries, (pending_count,) = materialize_with_aggregates(
        state.join(entry_keys, _NODE_KEYS, "semi"), count_where(is_pending)
    )
    previous_count = None
    while pending_count and pending_count != previous_count:
        previous_count = pending_count
        previous_entries = entries
        entries, (pending_count,) = materialize_with_aggregates(
            _jump_pointers(entries, entries), count_where(is_pending)
        )
        release(previous_entries)

    resolved = _jump_pointers(state, entries)
    has_root = F.col("status").isin(ROOTED, ORPHANED)
    return resolved.select(
        "tree",
        "node",
        F.when(has_root, F.col("reached")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
        F.coalesce("status", F.lit(CYCLIC)).alias("status"),
    )


def _jump_pointers(state: DataFrame, targets: DataFrame) -> DataFrame:
    lookup = targets.select(
        "tree",
        F.col("node").alias("next"),
        F.struct("reached", "depth", "next", "status").alias("ahead"),
    )
    joined = salted_join(
        state.where(F.col("status").isNull()), lookup, ["tree", "next"], "left"
    )
    updated = joined.select(
        "tree",
        "node",
        F.coalesce("ahead.reached", "reached").alias("reached"),
        (F.col("depth") + F.coalesce(F.col("ahead.depth") + 1, F.lit(0))).alias(
            "depth"
        ),
        F.col("ahead.next").alias("next"),
        F.when(F.col("ahead").isNull(), ORPHANED)
        .otherwise(F.col("ahead.status"))
        .alias("status"),
    )
    return state.where(F.col("status").isNotNull()).unionByName(updated)


def _jump_pointers_within_batches(links: DataFrame) -> DataFrame:
    """Run pointer jumping within each Arrow batch of sorted rows.

    Parent ids are usually close to their children's, so most links can be followed without leaving the batch.
    """

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, node, parent = (
                column.fill_null(0).to_numpy() for column in batch.columns
            )
            is_root = batch["parent"].is_null().to_numpy(zero_copy_only=False)
            parent_index = pd.MultiIndex.from_arrays([tree, node]).get_indexer(
                pd.MultiIndex.from_arrays([tree, parent])
            )
            has_local_parent = (parent_index >= 0) & ~is_root
            ancestor = np.where(has_local_parent, parent_index, np.arange(len(node)))
            depth = has_local_parent.astype(np.int64)
            for _ in range(len(node).bit_length()):
                ancestor, depth = ancestor[ancestor], depth + depth[ancestor]
            status = pa.array(
                np.where(is_root[ancestor], ROOTED, CYCLIC),
                pa.string(),
                mask=~(is_root | has_local_parent)[ancestor],
            )
            columns = [tree, node, node[ancestor], depth, parent[ancestor], status]
            yield pa.record_batch(
                columns, ["tree", "node", "reached", "depth", "next", "status"]
            )

    return links.mapInArrow(resolve_batches, _STATE_SCHEMA)
