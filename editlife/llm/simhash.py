"""Near-duplicate detection using SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

For a Hamming radius r, each bit position is assigned a nonzero vector of r + 1 bits. Every nonzero vector v defines a
hash table whose mask selects the positions that have an odd inner product with v. Any r positions are all orthogonal
to some v, so two fingerprints within the radius collide in that table and there are no false negatives.

Fingerprints are deduplicated first. Oversized buckets are then split recursively on the bits outside their mask until
they fit the size limit. Each bucket emits only a spanning forest of its edges rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.llm.corpus import document_key, field_ddl, keyed_rows, union_all
from editlife.llm.expressions import shingle_hashes, text_or_empty
from editlife.operators.graphs import symmetrize_edges, connected_components
from editlife.operators.groups import salted_join
from editlife.operators.lookups import KeySet
from editlife.sources.folders import materialize, materialize_with_aggregates, release

_BITS = 64
_BUCKET_KEYS = ["mask", "bucket"]


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size (``shingle_words``) and maximum Hamming distance between matching fingerprints (``max_distance``).

    Buckets with more than ``bucket_size`` fingerprints are split further, which affects performance but not results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if not 1 <= 2**self.max_distance <= self.bucket_size:
            raise ValueError(
                "max_distance must not be negative, and bucket_size must be 2 ** max_distance or more"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its component).

    A text shorter than one shingle is treated as a single shingle. Null texts and texts without words get fingerprint
    0 and are matched like any other. Duplicate rows are preserved. A row with a null id still connects other rows and
    gets their minimum id, or null if there is none. Empty input returns no rows.
    """
    members = _assign_groups(docs, config)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each of the ``near_duplicate_groups``, preserving all columns."""
    key_counts = materialize(
        _assign_groups(docs, config).groupBy("key", "leader").count()
    )
    is_representative = F.col("key") == F.col("leader")
    is_repeated = F.col("count") > 1
    rows = keyed_rows(docs, document_key())
    repeated_keys = key_counts.filter(is_representative & is_repeated)
    deduplicated = KeySet(
        key_counts.filter(~is_representative | is_repeated).select("key")
    ).others(rows)
    if not repeated_keys.isEmpty():
        candidates = (
            KeySet(repeated_keys.select("key")).candidates(rows).dropDuplicates(["key"])
        )
        deduplicated = deduplicated.unionByName(
            candidates.join(repeated_keys, "key", "left_semi")
        )
    return deduplicated.select("row.*")


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` other bits are all unset in at least one mask."""
    tables = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    vectors = {bit: tables[i % len(tables)] for i, bit in enumerate(free_bits)}
    masks = {
        sum(
            1 << bit
            for bit, vector in vectors.items()
            if (vector & table).bit_count() % 2
        )
        for table in tables
    }
    return sorted(base_mask | mask for mask in masks)


def spanning_links(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges (``node``, ``other``) spanning each near-duplicate component of distinct ``fingerprint`` values."""
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    forests = []
    while True:
        entries = pending.mapInArrow(
            lambda batches: _expand_by_masks(batches, config.max_distance),
            pending.schema,
        )
        entries = entries.withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized, (n_oversized,) = materialize_with_aggregates(
            sizes.filter(F.col("count") > config.bucket_size), F.count("*")
        )
        if not n_oversized:
            return union_all([*forests, _spanning_forest(entries, config.max_distance)])
        flagged = materialize(salted_join(entries, oversized, _BUCKET_KEYS, "left"))
        forests.append(
            _spanning_forest(flagged.filter(F.isnull("count")), config.max_distance)
        )
        pending = flagged.filter(F.isnotnull("count")).select("fingerprint", "mask")


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the key of its group's representative (``leader``)."""
    rows = materialize(_compute_fingerprints(docs, config.shingle_words))
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    edges = symmetrize_edges(spanning_links(fingerprints, config).distinct())
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")

    labeled = materialize(fingerprints.join(labels, "fingerprint"))
    min_keys = salted_join(
        labeled,
        labeled.groupBy("label").agg(F.min("senior").alias("eldest")),
        ["label"],
    )
    joined = fingerprints.join(
        min_keys.select("fingerprint", "eldest"), "fingerprint", "left"
    )
    representatives = materialize(
        joined.select(
            "fingerprint", F.coalesce("eldest", "senior")["key"].alias("leader")
        )
    )
    release(fingerprints, labeled)
    return salted_join(rows, representatives, ["fingerprint"])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": _majority_bits(batch["hashes"])}
            )

    hashed = docs.select(
        document_key(), shingle_hashes(text_or_empty(), shingle_words).alias("hashes")
    )
    return hashed.mapInArrow(
        fingerprint_batches, f"{field_ddl(hashed, 'key')}, fingerprint long"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits that are set in more than half of them."""
    values = hashes.flatten().to_numpy().view(np.uint64)
    sizes = hashes.value_lengths().to_numpy()
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    thresholds = sizes[non_empty] // 2
    majority = np.zeros(len(sizes), np.uint64)
    for shift in range(0, _BITS, 8):
        byte = (values >> shift).astype(np.uint8)
        for bit in range(8):
            bit_counts = np.add.reduceat((byte >> bit) & 1, starts, dtype=np.int32)
            majority[non_empty] |= (bit_counts > thresholds).astype(np.uint64) << (
                shift + bit
            )
    return pa.array(majority.view(np.int64))


def _expand_by_masks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per covering mask that extends its current mask."""
    get_child_masks = cache(
        lambda mask: np.array(covering_masks(mask, radius), np.uint64).view(np.int64)
    )
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy().view(np.uint64)
        for mask in np.unique(masks):
            members = fingerprints[masks == mask]
            child_masks = get_child_masks(int(mask))
            yield pa.record_batch(
                {
                    "fingerprint": members.repeat(len(child_masks)),
                    "mask": np.tile(child_masks, len(members)),
                }
            )


def _spanning_forest(entries: DataFrame, radius: int) -> DataFrame:
    """Return edges from each fingerprint to the minimum of its component within a bucket. Expects small buckets."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            groups = np.split(
                members, np.cumsum(batch["members"].value_lengths().to_numpy())[:-1]
            )
            roots = np.concatenate(
                [group[_component_labels(group, radius)] for group in groups]
            )
            yield pa.record_batch({"node": members, "other": roots}).filter(
                members != roots
            )

    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return (
        buckets.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "node long, other long")
    )


def _component_labels(members: np.ndarray, radius: int) -> np.ndarray:
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    labels = np.arange(len(members))
    while True:
        min_labels = np.where(adjacency, labels, len(members)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
