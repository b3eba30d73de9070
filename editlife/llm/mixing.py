"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with as many full epochs as fit, and the remainder is sampled. Every document gets an
exponentially distributed sampling key divided by its quality. Documents are selected in key order until their
cumulative size reaches the remainder. Only DataFrame functions are used.

The cumulative sum is computed in two stages so that no task sorts an entire source: first over key range buckets
(``slice``), which are aggregated map-side, then over the documents in the bucket where the target is reached. The
result is one cutoff per source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editlife.llm.corpus import document_key, shuffle_partition_count
from editlife.llm.expressions import text_or_empty, word_count
from editlife.operators.groups import scan
from editlife.operators.lookups import join_narrow
from editlife.operators.running import running_row_number
from editlife.sources.folders import materialize, materialize_with_aggregates, release

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeights = Callable[[DataFrame], DataFrame]

_SYMBOL = r"[^\p{L}\p{M}\p{N}\s.,'-]"
_SYMBOL_PENALTY = 20
_QUALITY_RANGE = (1e-9, 1e9)


def named_weights(weights: Mapping[str | None, float]) -> SourceWeights:
    """Assign weights by source name. Unlisted sources get no weight and are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(x)
                for entry in weights.items()
                if entry[0] is not None
                for x in entry
            )
        )
        weight = F.when(F.isnull("source"), weights.get(None, 0)).otherwise(
            F.try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", weight)

    return add_weights


def repeating_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = scan(
            sources.withColumn("unnamed", F.isnull("source")),
            [],
            ["unnamed", "source"],
            place=running_row_number(),
        )
        weight = F.get(
            F.lit(list(weights)), ((F.col("place") - 1) % len(weights)).cast("int")
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plain_prose_quality() -> Column:
    """Score text as 1 for only letters, digits and common punctuation, tending to 0 as other symbols increase."""
    length = F.length(text_or_empty()) + 1.0
    return length / (
        length
        + F.regexp_count(text_or_empty(), F.lit(_SYMBOL)).cast("long") * _SYMBOL_PENALTY
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus word count by weight, capped at ``max_epochs`` per source."""

    source_weights: SourceWeights
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, and the number of ``copies`` to include in the mix.

    ``quality`` is a deterministic expression on ``docs`` and defaults to ``plain_prose_quality``. Documents with null,
    NaN or non-positive quality are sampled last. Documents are never split, so a source misses its target by at most
    half a document. Null sources and ids are treated as ordinary values. A text with no words has size 0 and is sampled
    normally, unless its entire source has no words. Rows with the same id, text, source and quality are all counted and
    are sampled together. Sampling keys are hashes, so the mix is deterministic across runs and partitionings. Empty
    input returns no rows.
    """
    keys_df = _materialize_sampling_keys(docs, _sampling_key(config.seed, quality))
    plan = _with_copies(keys_df, _compute_cutoffs(keys_df, config))
    return plan.select(
        "turn.key.doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mixed(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` with all columns, each repeated as many times as ``plan_mix`` specifies.

    A source's sample consists of all its documents up to a cutoff key, so the lookup table has one row per source.
    Regardless of corpus size, no text is shuffled as long as that table is small enough to broadcast.
    """
    sampling_key = _sampling_key(config.seed, quality)
    keys_df = _materialize_sampling_keys(docs, sampling_key)
    plan = _with_copies(
        docs.select(_source_join_key(), sampling_key, F.struct("*").alias("row")),
        _compute_cutoffs(keys_df, config),
    )
    release(keys_df)
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` to a DataFrame of ``source`` and ``source_size``, redistributing budget above a source's cap.

    ``source`` can have high cardinality (e.g. one per web host), so only aggregates are collected to the driver.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    weighted_sources, (total_words, uncapped_weight) = materialize_with_aggregates(
        config.source_weights(sources).withColumn("weight", clamped_weight),
        F.sum(size),
        F.sum(weight),
    )
    max_words = size * float(config.max_epochs)
    words_per_weight = 0.0
    prev_n_capped = 0
    capped_words = 0.0
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - capped_words) / uncapped_weight,
        )
        is_capped = weight * words_per_weight > max_words
        n_capped, capped_words, uncapped_weight = weighted_sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped:
            break
        prev_n_capped = n_capped
    return weighted_sources.select(
        "source", size, F.least(weight * words_per_weight, max_words).alias("target")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("group")


def _sampling_key(seed: int, quality: Column | None) -> Column:
    """Build the sort key within a source: an exponential ``draw`` divided by quality, with ``key`` as tiebreaker."""
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    key = document_key(F.col("source"), F.isnull("source"))
    raw_quality = plain_prose_quality() if quality is None else quality.cast("double")
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / 2.0**52
    draw = -F.log(uniform) / F.least(
        F.greatest(F.nanvl(raw_quality, min_quality), min_quality), max_quality
    )
    return F.struct(draw.alias("draw"), key).alias("turn")


def _sampling_bucket(spark: SparkSession) -> Column:
    """Return the range bucket of the sampling key in ``turn``.

    Buckets have equal width in log(draw), whose density is at most 1/e for any quality distribution. The expected
    bucket size is therefore below one task's share of the data, even if a single source makes up the whole corpus.
    """
    return F.floor(F.log("turn.draw") * shuffle_partition_count(spark))


def _materialize_sampling_keys(docs: DataFrame, sampling_key: Column) -> DataFrame:
    return materialize(
        docs.select(
            _source_join_key(), sampling_key, word_count(text_or_empty()).alias("size")
        )
    )


def _compute_cutoffs(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and sampling cutoff, if any.
    The sample ends in bucket ``last_slice``, where it includes the sampling keys up to ``last_sampled``.
    """
    n_words, remaining = F.col("words"), F.col("room")
    bucketed = keys_df.withColumn("slice", _sampling_bucket(keys_df.sparkSession))
    bucket_sizes = materialize(
        bucketed.groupBy("group", "slice").agg(F.sum("size").alias("words"))
    )
    targets = with_source_targets(
        bucket_sizes.groupBy("group.source").agg(F.sum(n_words).alias("source_size")),
        config,
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias(
        "epochs"
    )
    budgets = targets.select(_source_join_key(), "source_size", "target", epochs)

    remaining_expr = (
        F.col("target")
        - F.col("epochs") * F.col("source_size")
        - _words_before("slice")
    )
    cutoff_buckets = (
        bucket_sizes.join(budgets, "group")
        .withColumn("room", remaining_expr)
        .filter((remaining > 0) & (remaining <= n_words))
    )
    candidates = join_narrow(
        bucketed, cutoff_buckets.select("group", "slice", remaining), ["group", "slice"]
    )
    key_sizes = candidates.groupBy("group", "slice", remaining, "turn").agg(
        F.sum("size").alias("words")
    )
    flagged = key_sizes.withColumn(
        "sampled",
        F.when(_words_before("turn") + n_words / 2 < remaining, F.col("turn")),
    )
    cutoffs = flagged.groupBy("group").agg(
        F.max("slice").alias("last_slice"), F.max("sampled").alias("last_sampled")
    )
    return budgets.join(cutoffs, "group", "left")


def _words_before(order_col: str) -> Column:
    cumulative_window = (
        Window.partitionBy("group")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("words").over(cumulative_window) - F.col("words")


def _with_copies(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    is_sampled = (_sampling_bucket(df.sparkSession) < F.col("last_slice")) | (
        F.col("turn") <= F.col("last_sampled")
    )
    joined = join_narrow(df, cutoffs, ["group"], spread_by=F.col("turn"))
    return joined.withColumn(
        "copies", F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    )
