"""Contributor scores: the sum, mean and count of each contributor's article revision lifetimes."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import ARTICLE_NAMESPACE, DUMP_TIME
from editlife.functions.aggregates import (
    count_where,
    struct_fields,
    min_row_by,
    score_columns,
)
from editlife.functions.contributors import contributor_name, is_registered
from editlife.operators.ranking import descending_rank, with_rank_counts
from editlife.plans.scoring.lifetimes import with_end_by_parent, with_end_by_time, life
from editlife.plans.scoring.revisions import (
    REVISION_KEY,
    article_revisions,
    filter_articles,
    flatten,
    measure_histories,
)

SCORE_COLUMNS = [
    "contributor",
    "is_registered",
    "score_sum",
    "score_avg",
    "score_count",
]

# Maps each dashboard metric to its score column.
METRICS = {"Sum": "score_sum", "Avg": "score_avg", "Count": "score_count"}


@dataclass(frozen=True)
class ScoringRules:
    """Options for handling anomalies in revision histories. By default, every stored revision is scored as is."""

    dump_time: int = DUMP_TIME
    # What ends a lifetime: the page's next revision by timestamp, or the revision's earliest child.
    successor: Literal["time", "parent"] = "time"
    # A revision saved after the dump time has a negative lifetime. Keep it, clip it to 0, or drop the revision.
    after_dump: Literal["keep", "clip", "drop"] = "keep"
    # Deduplicate revisions before scoring.
    drop_repeats: bool = False
    # Exclude revisions with a hidden author from scores. They still end the lifetimes of their predecessors.
    drop_hidden_authors: bool = False
    # Score a username separately from an identical IP address.
    split_by_registration: bool = False

    def __post_init__(self) -> None:
        if self.successor not in ("time", "parent"):
            raise ValueError(
                f"successor must be time or parent, not {self.successor!r}"
            )
        if self.after_dump not in ("keep", "clip", "drop"):
            raise ValueError(
                f"after_dump must be keep, clip or drop, not {self.after_dump!r}"
            )


def compute_revision_lifetimes(
    pages: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each article revision with the time it was superseded (``end_epoch``) and its ``life`` in seconds."""
    revisions = article_revisions(pages).drop("title")
    if rules.after_dump == "drop":
        revisions = revisions.filter(
            F.coalesce(F.col("start_epoch") <= rules.dump_time, F.lit(True))
        )
    if rules.drop_repeats:
        revisions = _deduplicate_revisions(revisions)
    if rules.successor == "time":
        intervals = with_end_by_time(
            revisions, measure_histories(filter_articles(pages))
        )
    else:
        intervals = with_end_by_parent(revisions)
    lifetime = life(rules.dump_time)
    if rules.after_dump == "clip":
        lifetime = F.when(
            (F.col("start_epoch") > rules.dump_time) & (lifetime < 0), 0
        ).otherwise(lifetime)
    return intervals.select(
        *REVISION_KEY,
        "contributor",
        "is_registered",
        "start_epoch",
        "end_epoch",
        lifetime.alias("life"),
    )


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    value_columns = ["start_epoch", "contributor", "is_registered", "parent_id"]
    deduplicated = revisions.groupBy(*REVISION_KEY).agg(
        min_row_by(value_columns).alias("copy")
    )
    return deduplicated.select(*REVISION_KEY, *struct_fields("copy", value_columns))


def contributor_scores(
    pages: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return one row of scores per contributor name and registration status.

    By default, lifetimes are aggregated by name, so a username that matches an IP address yields two rows with the
    same scores. Map-side aggregation reduces a bot's millions of revisions to one row per task before the last shuffle.
    """
    lifetimes = compute_revision_lifetimes(pages, rules)
    if rules.drop_hidden_authors:
        lifetimes = lifetimes.filter(F.col("contributor").isNotNull())
    if rules.split_by_registration:
        return lifetimes.groupBy("contributor", "is_registered").agg(*score_columns())
    registration_statuses = F.array_distinct(
        F.array(F.min("is_registered"), F.max("is_registered"))
    )
    scores_by_name = lifetimes.groupBy("contributor").agg(
        registration_statuses.alias("kinds"), *score_columns()
    )
    return scores_by_name.withColumn("is_registered", F.explode("kinds")).select(
        *SCORE_COLUMNS
    )


def compute_namespace_scores(
    pages: DataFrame, namespaces: DataFrame, dump_time: int = DUMP_TIME
) -> DataFrame:
    """Compute scores per namespace and contributor. A page stored in two namespaces has a separate history in each."""
    namespaced_pages = pages.filter(F.col("ns").isNotNull())
    intervals = with_end_by_time(
        flatten(namespaced_pages), measure_histories(namespaced_pages, "ns", "page_id")
    )
    scores = (
        intervals.select("ns", "contributor", life(dump_time))
        .groupBy("ns", "contributor")
        .agg(*score_columns())
    )
    enriched_scores = scores.join(namespaces, "ns", "left")
    return enriched_scores.select(
        "ns", "contributor", "ns_name", "score_sum", "score_avg", "score_count"
    )


def rank_by_total(scores: DataFrame) -> DataFrame:
    """Add ``score_rank``: 1 plus the number of rows with a greater ``score_sum``, or null if ``score_sum`` is null."""
    rank = F.when(F.col("score_sum").isNotNull(), descending_rank())
    return with_rank_counts(scores, [], ["score_sum"]).select(
        *scores.columns, rank.alias("score_rank")
    )


def compute_stage_counts(pages: DataFrame) -> DataFrame:
    """Return one row of page, revision and contributor counts for all scoring stages, computed in a single pass."""
    is_article = F.col("ns") == ARTICLE_NAMESPACE
    history = F.arrays_zip(
        F.col("revision.timestamp").alias("timestamp"),
        F.col("revision.contributor").alias("author"),
    )
    exploded = pages.select(
        is_article.alias("is_article"),
        F.posexplode_outer(F.when(is_article, history)).alias("slot", "r"),
    )
    is_revision = F.col("slot").isNotNull()
    is_first_position = F.coalesce("slot", F.lit(0)) == 0
    registered = F.when(is_revision, is_registered(F.col("r.author")))
    counts_by_name = exploded.groupBy(
        contributor_name(F.col("r.author")).alias("contributor")
    ).agg(
        count_where(is_first_position).alias("page_rows"),
        count_where(is_first_position & F.col("is_article")).alias("article_rows"),
        count_where(~is_revision & F.col("is_article")).alias("empty_articles"),
        count_where(is_revision).alias("revisions"),
        F.count("r.timestamp").alias("scored_revisions"),
        (
            F.bool_or(registered).cast("long") + F.bool_or(~registered).cast("long")
        ).alias("score_rows"),
    )
    counts_by_name = counts_by_name.withColumn(
        "contributors", F.col("contributor").isNotNull().cast("long")
    )
    count_columns = [
        "page_rows",
        "article_rows",
        "empty_articles",
        "revisions",
        "scored_revisions",
        "contributors",
        "score_rows",
    ]
    return counts_by_name.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )
