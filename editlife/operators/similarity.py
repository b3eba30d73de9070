"""Exact Jaccard similarity self-join of sets stored as one row per member.

Candidates are generated by prefix filtering. With items sorted by ascending frequency, the first m + 1 items shared
by two similar sets fall within a short prefix of each. If items are hashed into m buckets, two of those must share a
bucket (Wang et al., 2016). Sets are therefore joined only on such item pairs, which are selective even for frequent
items. Candidates are pruned using bitmap sketches of both sets (Sandes, Teodoro and Melo, 2020) before their exact
overlap is counted. There are no false negatives, and no set is collected into a single row.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where, explode_range
from editlife.functions.epochs import floor_div
from editlife.operators.groups import Groups, salted_join, scan
from editlife.operators.running import group_size, running_row_number
from editlife.sources.folders import materialize

_SIGNATURE_COLUMNS = ["tier", "first", "second"]
_SKETCH_COLUMNS = ["sketch_low", "sketch_high"]

# Target number of candidate pairs per task when salting a signature.
_PAIRS_PER_SALT = 100_000


def find_similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    item_groups: Groups | None = None,
) -> DataFrame:
    """Find similar sets in distinct ``(owner, item)`` rows; return ``owner_a < owner_b``, ``shared`` and ``similarity``."""
    members = materialize(members)
    set_stats = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), *_sketch_aggregates())
        .filter(F.col("size") >= min_size)
    )
    with_set_stats = materialize(salted_join(members, set_stats, ["owner"]))
    with_frequency = (item_groups or Groups.measure(with_set_stats, "item")).scan(
        with_set_stats, ["owner"], owners=group_size()
    )
    ranked = scan(
        with_frequency, ["owner"], ["owners", "item"], place=running_row_number()
    )
    ranked = materialize(ranked.filter(F.col("owners") > 1).drop("owners"))

    min_overlap_ratio = threshold / (1 + threshold)
    total_size = F.col("small.size") + F.col("large.size")
    hamming_distance = sum(
        F.bit_count(F.col("small")[name].bitwiseXOR(F.col("large")[name]))
        for name in _SKETCH_COLUMNS
    )
    candidates = materialize(
        meetings(_build_signatures(ranked, threshold))
        .filter(
            (F.col("small") < F.col("large"))
            & _meets_threshold(
                total_size - hamming_distance, 2 * min_overlap_ratio, total_size
            )
        )
        .select(
            F.col("small.owner").alias("small"),
            F.col("large.owner").alias("large"),
            total_size.alias("sizes"),
        )
        .distinct()
    )
    overlaps = (
        salted_join(
            candidates, ranked.select(F.col("owner").alias("small"), "item"), ["small"]
        )
        .join(
            ranked.select(F.col("owner").alias("large"), "item"),
            ["large", "item"],
            "semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    return overlaps.filter(
        _meets_threshold(F.col("shared"), min_overlap_ratio, F.col("sizes"))
    ).select(
        F.least("small", "large").alias("owner_a"),
        F.greatest("small", "large").alias("owner_b"),
        "shared",
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"),
    )


def meetings(signatures: DataFrame) -> DataFrame:
    """Return ``(small, large)`` set pairs that share a signature, salting the join by each signature's pair count."""
    is_small = F.col("is_small")
    num_salts = F.col("salts")
    pair_count = count_where(is_small).cast("double") * F.count("*")
    signature_stats = signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.count("*").alias("sets"), pair_count.alias("pairs")
    )
    salt_counts = signature_stats.filter(F.col("pairs") > 1).select(
        *_SIGNATURE_COLUMNS,
        F.least(F.ceil(F.col("pairs") / _PAIRS_PER_SALT), F.ceil(F.sqrt("sets"))).alias(
            "salts"
        ),
    )
    with_salt_counts = materialize(
        salted_join(signatures, salt_counts, _SIGNATURE_COLUMNS)
    )
    large_sets = with_salt_counts.select(
        *_SIGNATURE_COLUMNS,
        F.pmod(F.xxhash64("set"), num_salts).alias("salt"),
        F.col("set").alias("large"),
    )
    exploded_salt = explode_range(F.lit(0).cast("long"), num_salts - 1).alias("salt")
    small_sets = with_salt_counts.filter(is_small).select(
        *_SIGNATURE_COLUMNS, exploded_salt, F.col("set").alias("small")
    )
    # Pin the partition count because AQE sizes partitions by input bytes, not by the number of output pairs.
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return large_sets.repartition(num_partitions, *_SIGNATURE_COLUMNS, "salt").join(
        small_sets.hint("merge"), [*_SIGNATURE_COLUMNS, "salt"]
    )


def _build_signatures(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair the same-bucket prefix items of each ``set``, for every ``tier`` in which it could be the larger set.

    The smaller set's size determines the tier, and therefore the number of buckets. The smaller set must share a
    higher fraction of its items, so only signatures flagged ``is_small`` are used for that side. In a tier with no
    buckets, each item is paired with itself.
    """
    size = F.col("size")
    small_overlap_ratio = 2 * threshold / (1 + threshold)
    num_buckets = F.floor(F.pow(2, F.col("tier")))

    def get_tier(small_size: Column) -> Column:
        min_overlap = _ceil_fraction(small_size, small_overlap_ratio)
        return F.when(min_overlap < 2, -1).otherwise(
            F.greatest(F.floor(F.log2(min_overlap)) - 2, F.lit(0))
        )

    def is_in_prefix(overlap_ratio: Fraction) -> Column:
        return (
            F.col("place")
            <= size - _ceil_fraction(size, overlap_ratio) + num_buckets + 1
        )

    tiered = ranked.withColumn(
        "tier", explode_range(get_tier(_ceil_fraction(size, threshold)), get_tier(size))
    )
    entry = F.struct(
        "place",
        "item",
        ((F.col("tier") == get_tier(size)) & is_in_prefix(small_overlap_ratio)).alias(
            "is_small"
        ),
    )
    item_bucket = F.pmod(F.xxhash64("item"), F.greatest(num_buckets, F.lit(1)))
    by_bucket = (
        tiered.filter(is_in_prefix(threshold))
        .groupBy(
            F.struct(size, "owner", *_SKETCH_COLUMNS).alias("set"), "tier", item_bucket
        )
        .agg(F.collect_list(entry).alias("entries"))
    )
    item_pairs = by_bucket.withColumn("first", F.explode("entries")).withColumn(
        "second", F.explode("entries")
    )
    rank_gap = F.col("second.place") - F.col("first.place")
    item_cols = (F.col(name)["item"].alias(name) for name in ("first", "second"))
    ordered_pairs = item_pairs.filter(
        F.when(num_buckets > 0, rank_gap > 0).otherwise(rank_gap == 0)
    )
    return materialize(
        ordered_pairs.select("tier", *item_cols, "set", "second.is_small")
    )


def _sketch_aggregates() -> list[Column]:
    """Return the aggregates that build a set's XOR bitmap sketch.

    Each item flips one bit, so the Hamming distance between two sketches is at most the size of their sets'
    symmetric difference.
    """
    item_hash = F.hash("item")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), item_hash)
    word_index = F.pmod(F.shiftright(item_hash, 6), F.lit(len(_SKETCH_COLUMNS)))
    return [
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_SKETCH_COLUMNS)
    ]


def _ceil_fraction(total: Column, fraction: Fraction) -> Column:
    """Return ``total * fraction``, rounded up."""
    return -floor_div(total * -fraction.numerator, fraction.denominator)


def _meets_threshold(count: Column, fraction: Fraction, total: Column) -> Column:
    return count * fraction.denominator >= total * fraction.numerator
