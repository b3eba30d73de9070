"""Alternative contributor scores that correct for different sources of bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.aggregates import (
    count_where,
    explode_range,
    safe_divide,
    score_columns,
)
from editlife.functions.contributors import ip_range
from editlife.functions.epochs import utc_year, year_of, year_start
from editlife.operators.ranking import (
    exact_quantile,
    midrank_fraction,
    with_rank_stats_for_groups,
    with_row_numbers,
)
from editlife.operators.running import previous_non_null
from editlife.plans.history.edits import EditHistory, PageTimelines


def clean_scores(history: EditHistory) -> DataFrame:
    """Scores free of repeats, hidden authors and edits after the dump, with user names apart from addresses."""
    group_keys = ["contributor", "is_registered"]
    ranked_edits = with_row_numbers(
        history.named_edits.select(*group_keys, "page_id", "life", "is_live"),
        group_keys,
        ["life"],
    )
    return ranked_edits.groupBy(*group_keys).agg(
        *score_columns(),
        exact_quantile("life", 0.5).alias("median_life"),
        F.count_distinct("page_id").alias("pages"),
        count_where(F.col("is_live")).alias("live_edits"),
    )


def run_scores(history: EditHistory) -> DataFrame:
    """Score contributors by runs of consecutive edits, so that frequent saves are not penalized."""
    is_run_end = F.col("is_live") | F.col("is_replaced_by_other")
    run_count = count_where(is_run_end)

    def with_previous_run_end(timelines: PageTimelines) -> DataFrame:
        return timelines.along(
            timelines.placed(),
            previous_end=previous_non_null(F.when(is_run_end, F.col("position"))),
        )

    return (
        history.per_page(with_previous_run_end)
        .filter(F.col("contributor").isNotNull())
        .groupBy("contributor")
        .agg(
            F.count("*").alias("edits"),
            run_count.alias("runs"),
            F.sum("life").alias("score_sum"),
            safe_divide(F.sum("life"), run_count).alias("score_avg"),
            F.max(F.col("position") - F.coalesce("previous_end", F.lit(0))).alias(
                "longest_run"
            ),
        )
    )


def page_relative_scores(history: EditHistory, min_edits: int = 5) -> DataFrame:
    """Score contributors by the within-page lifetime rank of their replaced edits, to control for page activity."""

    def rank_within_page(timelines: PageTimelines) -> DataFrame:
        replaced_edits = (
            timelines.placed()
            .filter(~F.col("is_live"))
            .select("page_id", "contributor", "life")
        )
        return with_rank_stats_for_groups(replaced_edits, timelines.by_page, ["life"])

    return (
        history.per_page(rank_within_page)
        .filter((F.col("group_rows") >= min_edits) & F.col("contributor").isNotNull())
        .groupBy("contributor")
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct("page_id").alias("pages"),
            F.avg(midrank_fraction()).alias("mean_standing"),
        )
    )


def ip_range_scores(history: EditHistory) -> DataFrame:
    """Score anonymous edits per IP range, to account for editors whose address changes."""
    anonymous_edits = history.named_edits.filter(~F.col("is_registered"))
    return anonymous_edits.groupBy(
        ip_range(F.col("contributor")).alias("ip_range")
    ).agg(
        F.count_distinct("contributor").alias("addresses"),
        F.count_distinct("page_id").alias("pages"),
        *score_columns(),
    )


def year_end_scores(history: EditHistory) -> DataFrame:
    """Compute each contributor's score as of the end of every year before the dump year.

    Each edit emits a +1 event when its lifetime starts and a -1 event when it ends. Events are pre-aggregated per
    contributor and year, so only the aggregates, not the individual edits, are exploded across later years.
    """
    start_event = F.struct(F.col("start_epoch").alias("at"), F.lit(1).alias("step"))
    end_event = F.struct(
        (F.col("start_epoch") + F.col("life")).alias("at"), F.lit(-1).alias("step")
    )
    events = history.named_edits.select(
        "contributor", F.inline(F.array(start_event, end_event))
    )
    event_year_end = year_start(F.col("own_year") + 1)
    yearly_totals = (
        events.withColumn("own_year", utc_year(F.col("at")))
        .groupBy("contributor", "own_year")
        .agg(
            F.sum(F.col("step") * (event_year_end - F.col("at"))).alias("seconds"),
            F.sum("step").alias("clocks"),
            count_where(F.col("step") == 1).alias("edits"),
        )
    )
    exploded_totals = yearly_totals.withColumn(
        "year", explode_range(F.col("own_year"), F.lit(year_of(history.dump_time) - 1))
    )
    score_sum = F.sum(
        F.col("seconds")
        + F.col("clocks") * (year_start(F.col("year") + 1) - event_year_end)
    )
    return exploded_totals.groupBy("year", "contributor").agg(
        score_sum.alias("score_sum"),
        safe_divide(score_sum, F.sum("edits")).alias("score_avg"),
        F.sum("edits").alias("score_count"),
    )
