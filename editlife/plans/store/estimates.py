"""Sketch-based estimates that need only one scan and minimal shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.functions.epochs import month_label, utc_month, utc_year
from editlife.plans.history.edits import EditHistory
from editlife.plans.scoring.revisions import article_revisions

# Sketches of 2^14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14

# Maximum number of partial sketches that the final task merges, regardless of the number of map tasks.
_MERGE_GROUPS = 64

# With this many counters a frequent-items sketch overcounts by less than 0.05% of all rows.
_TRACKED_NAMES = 10_000

_LIFE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _hash_for_sketch(column_name: str) -> Column:
    """Hash non-null values so that empty strings, which sketches would otherwise skip, are counted."""
    return F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))


def _group_by_merge_group(df: DataFrame):
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def estimate_store_size(pages: DataFrame) -> DataFrame:
    """Return one row with the article revision count and approximate distinct revision, page and contributor counts."""
    key_columns = {
        "distinct_revisions": "revision_id",
        "pages": "page_id",
        "contributors": "contributor",
    }
    sketches = article_revisions(pages).agg(
        F.count("*").alias("revisions"),
        *(
            F.hll_sketch_agg(_hash_for_sketch(key), _SKETCH_BITS).alias(name)
            for name, key in key_columns.items()
        ),
    )
    return sketches.select(
        "revisions", *(F.hll_sketch_estimate(name).alias(name) for name in key_columns)
    )


def build_monthly_sketches(pages: DataFrame) -> DataFrame:
    """Build a ``sketch`` of the distinct contributors in each ``month``.

    Theta sketches retain the smallest hashes, so they are unaffected by row order or duplicates and can be merged
    across months without double counting.
    """
    valid_revisions = article_revisions(pages).dropna(
        subset=["start_epoch", "contributor"]
    )
    return valid_revisions.groupBy(utc_month(F.col("start_epoch")).alias("month")).agg(
        F.theta_sketch_agg(_hash_for_sketch("contributor"), _SKETCH_BITS).alias(
            "sketch"
        )
    )


def estimate_active_contributors(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct contributors per month and over a trailing window of ``months`` months.

    ``sketches`` is the output of ``build_monthly_sketches``.
    """
    exploded = sketches.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    )
    estimates = exploded.groupBy(
        F.add_months("month", "later").alias("last_month")
    ).agg(
        F.max(F.when(F.col("later") == 0, F.theta_sketch_estimate("sketch"))).alias(
            "contributors"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            f"contributors_{months}m"
        ),
    )
    return estimates.dropna().select(
        month_label(F.col("last_month")).alias("month"), *estimates.columns[1:]
    )


def lifetime_quantiles(history: EditHistory) -> DataFrame:
    """Estimate lifetime quantiles of superseded edits per year and registration status, within 0.1% rank error."""
    quantiles = F.percentile_approx(
        "life", list(_LIFE_QUANTILES.values()), accuracy=2000
    )
    yearly_stats = (
        history.edits.filter(~F.col("is_live"))
        .groupBy(utc_year(F.col("start_epoch")).alias("year"), "is_registered")
        .agg(F.count("*").alias("edits"), quantiles.alias("quantiles"))
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(_LIFE_QUANTILES)
    )
    return yearly_stats.select("year", "is_registered", "edits", *quantile_columns)


def find_heavy_hitters(pages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return contributors, usually bots, with at least ``min_share`` of the article revisions that have an author.

    The sketch never undercounts, so there are no false negatives, but contributors just below the threshold may be
    included.
    """
    if min_share * _TRACKED_NAMES < 10:
        raise ValueError(
            f"a share below {10 / _TRACKED_NAMES} is too small to estimate; count it exactly"
        )
    contributors = article_revisions(pages).select("contributor").dropna()
    max_tracked = F.lit(_TRACKED_NAMES)
    partial_sketches = _group_by_merge_group(contributors).agg(
        F.count("*").alias("total"),
        F.call_function(
            "approx_top_k_accumulate", F.col("contributor"), max_tracked
        ).alias("sketch"),
    )
    # Group by a constant: Spark fails when combining zero sketches, which an empty partition would otherwise cause.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(round(2 / min_share))
    )
    candidates = merged.filter(F.col("total") > 0).select(
        "total", F.inline(top_k).alias("contributor", "revisions")
    )
    return candidates.filter(F.col("revisions") >= min_share * F.col("total")).select(
        "contributor", "revisions"
    )
