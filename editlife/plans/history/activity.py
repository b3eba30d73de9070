"""Edit activity over time: survival curves, monthly volume, newcomer retention, peak rates and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editlife.functions.aggregates import count_where, safe_divide
from editlife.functions.epochs import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    month_label,
    utc_month,
    utc_year,
)
from editlife.operators.groups import Groups, salted_join, scan
from editlife.operators.lookback import BLOCK, IS_OWN_BLOCK, overlapping_blocks
from editlife.operators.running import (
    group_sum,
    running_row_number,
    running_count,
    running_sum,
)
from editlife.plans.history.edits import EditHistory
from editlife.sources.folders import materialize

# Retention window, in seconds after a newcomer's first edit. Any edit within it counts as a return.
_RETURN_FROM, _RETURN_UNTIL = 30 * DAY, 365 * DAY

_CONTRIBUTOR_EDIT_ORDER = ["start_epoch", "page_id", "revision_id"]


def survival_curve(history: EditHistory) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of edit lifetimes, treating live edits as right-censored."""
    lifetime_counts = materialize(
        history.edits.groupBy("is_registered", "life").agg(
            F.count("*").alias("edits"),
            count_where(~F.col("is_live")).alias("replaced"),
        )
    )
    return Groups.measure(lifetime_counts, "is_registered").split(
        lifetime_counts, _compute_survival_curve
    )


def _compute_survival_curve(lives: DataFrame, groups: Groups) -> DataFrame:
    totals = groups.scan(
        lives, ["life"], so_far=running_sum("edits"), in_all=group_sum("edits")
    )
    risk_table = totals.withColumn(
        "at_risk", F.col("in_all") - F.col("so_far") + F.col("edits")
    ).filter(F.col("replaced") > 0)
    all_replaced = F.col("replaced") == F.col("at_risk")
    log_factor = F.when(~all_replaced, F.log1p(-F.col("replaced") / F.col("at_risk")))
    curve = groups.scan(risk_table, ["life"], log_survival=running_sum(log_factor))
    survival = F.when(all_replaced, 0.0).otherwise(F.exp("log_survival"))
    return curve.select(
        "is_registered", "life", "at_risk", "replaced", survival.alias("survival")
    )


def monthly_activity(history: EditHistory) -> DataFrame:
    """Aggregate edits, contributors, pages and mean lifetime by UTC month for registered, anonymous and all editors."""
    editor_group = F.when(F.col("is_registered"), "registered").otherwise("anonymous")
    exploded_edits = history.edits.withColumns(
        {"month": utc_month(F.col("start_epoch"))}
    ).withColumn("editor_group", F.explode(F.array(editor_group, F.lit("all"))))
    monthly_stats = exploded_edits.groupBy("month", "editor_group").agg(
        F.count("*").alias("edits"),
        count_where(F.col("is_short")).alias("short_edits"),
        F.count_distinct("contributor").alias("contributors"),
        F.count_distinct("page_id").alias("pages"),
        safe_divide(F.sum("life"), F.count("*")).alias("mean_life"),
    )
    return monthly_stats.withColumn("month", month_label(F.col("month")))


def newcomer_retention(history: EditHistory) -> DataFrame:
    """Compute retention of registered newcomers by cohort year and whether their first edit was short-lived.

    Each contributor's edits are pre-aggregated to the first and last per time bucket. A bucket is shorter than the
    retention window, so if any of its edits falls within the window, its first or last edit does too.
    """
    time_bucket = floor_div(F.col("start_epoch"), _RETURN_UNTIL - _RETURN_FROM)
    bucket_bounds = (
        history.edits.filter("is_registered")
        .groupBy("contributor", time_bucket)
        .agg(
            F.min(F.struct(*_CONTRIBUTOR_EDIT_ORDER, "is_short")).alias("first"),
            F.max("start_epoch").alias("last"),
        )
    )
    boundary_epochs = F.flatten(F.collect_list(F.array("first.start_epoch", "last")))
    newcomers = bucket_bounds.groupBy("contributor").agg(
        F.min("first").alias("first"), boundary_epochs.alias("edges")
    )
    first_epoch = F.col("first.start_epoch")
    num_returned = count_where(
        F.exists(
            "edges", lambda ts: (ts - first_epoch).between(_RETURN_FROM, _RETURN_UNTIL)
        )
    )
    return (
        newcomers.filter(first_epoch <= history.dump_time - _RETURN_UNTIL)
        .groupBy(
            utc_year(first_epoch).alias("cohort_year"),
            F.col("first.is_short").alias("first_short_lived"),
        )
        .agg(
            F.count("*").alias("newcomers"),
            num_returned.alias("returned"),
            safe_divide(num_returned, F.count("*")).alias("return_rate"),
        )
    )


def peak_edit_rates(history: EditHistory, min_edits: int = 5) -> DataFrame:
    """Return each contributor's peak one-minute sliding window, if it contains at least ``min_edits`` edits."""
    edits = materialize(
        history.copies.filter(F.col("contributor").isNotNull()).select(
            "contributor", "page_id", "start_epoch"
        )
    )
    edits_per_second = edits.groupBy("contributor", "start_epoch").agg(
        F.count("*").alias("edits")
    )
    minute_window = (
        Window.partitionBy("contributor", BLOCK)
        .orderBy("start_epoch")
        .rangeBetween(0, MINUTE - 1)
    )
    rolling_counts = overlapping_blocks(
        edits_per_second, "start_epoch", 1 - MINUTE, HOUR
    ).withColumn("burst", F.sum("edits").over(minute_window))
    peaks = (
        rolling_counts.filter(IS_OWN_BLOCK)
        .groupBy("contributor")
        .agg(
            F.max("burst").alias("peak_edits"),
            F.min_by("start_epoch", F.struct(-F.col("burst"), "start_epoch")).alias(
                "peak_start"
            ),
            F.sum("edits").alias("edits"),
        )
        .filter(F.col("peak_edits") >= min_edits)
    )
    return (
        salted_join(edits, peaks, ["contributor"])
        .filter((F.col("start_epoch") - F.col("peak_start")).between(0, MINUTE - 1))
        .groupBy("contributor", "peak_edits", "peak_start", "edits")
        .agg(F.count_distinct("page_id").alias("peak_pages"))
        .select("contributor", "peak_edits", "peak_start", "peak_pages", "edits")
    )


def short_lived_streaks(history: EditHistory, min_edits: int = 3) -> DataFrame:
    """Find streaks of at least ``min_edits`` consecutive edits by a contributor, all quickly overwritten by others."""
    edits = history.named_edits.select(
        "contributor", *_CONTRIBUTOR_EDIT_ORDER, "is_short"
    )
    with_counts = scan(
        edits,
        ["contributor"],
        _CONTRIBUTOR_EDIT_ORDER,
        lasting_edits=running_count(~F.col("is_short")),
    )
    streaks = (
        with_counts.filter("is_short")
        .groupBy("contributor", "lasting_edits")
        .agg(
            F.count("*").alias("edits"),
            F.count_distinct("page_id").alias("pages"),
            F.min("start_epoch").alias("first_epoch"),
            F.max("start_epoch").alias("last_epoch"),
        )
        .filter(F.col("edits") >= min_edits)
    )
    numbered_streaks = scan(
        streaks, ["contributor"], ["lasting_edits"], streak_no=running_row_number()
    )
    return numbered_streaks.select(
        "contributor", "streak_no", "edits", "pages", "first_epoch", "last_epoch"
    )
