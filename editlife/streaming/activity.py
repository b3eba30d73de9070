"""Streaming aggregations over article edits in the revision feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.functions.epochs import HOUR, MINUTE, floor_div
from editlife.operators.groups import salted_join
from editlife.operators.lookups import Spans
from editlife.plans.scoring.revisions import select_feed_edits
from editlife.streaming.jobs import EditJob, UpsertJob


def _period_start(seconds: int) -> Column:
    return floor_div(F.col("start_epoch"), seconds) * seconds


def _filter_within_hour(stored_edits: DataFrame, new_edits: DataFrame) -> DataFrame:
    return stored_edits.filter(
        Spans.covering(new_edits, "start_epoch").widened(HOUR).meet("start_epoch")
    )


class PageHeads(UpsertJob):
    """Track each article's latest revision. Max is unaffected by order and duplicates, so no other state is needed."""

    columns = "page_id long, revision_id long, title string, contributor string, start_epoch long, text string"
    keys = ("page_id",)

    def rows(self, stream: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("start_epoch", "revision_id", "title", "contributor", "text")
        )
        return (
            select_feed_edits(stream)
            .groupBy("page_id")
            .agg(latest.alias("head"))
            .select("page_id", "head.*")
        )


class HourlyActivity(EditJob):
    """Count edits, pages and contributors by hour and registration status. Hours with late edits are recomputed."""

    held_columns = "revision_id long, page_id long, contributor string, is_registered boolean, start_epoch long"
    columns = "hour_start long, is_registered boolean, edits long, pages long, contributors long"
    keys = ("hour_start", "is_registered")

    def changes(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        hour = _period_start(HOUR).alias("hour_start")
        stored_edits = self.held.read(
            batch_no, lambda df: _filter_within_hour(df, new_edits)
        ).select("*", hour)
        affected_edits = salted_join(
            stored_edits,
            new_edits.select(hour, "is_registered").distinct(),
            self.keys,
            "semi",
        )
        return (
            affected_edits.unionByName(new_edits.select("*", hour))
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("edits"),
                F.count_distinct("page_id").alias("pages"),
                F.count_distinct("contributor").alias("contributors"),
            )
        )


class BusyPages(EditJob):
    """Flag articles with several edits by multiple contributors in a one-hour window that slides every 15 minutes."""

    held_columns = (
        "revision_id long, page_id long, contributor string, start_epoch long"
    )
    columns = "page_id long, window_start long, edits long, contributors long"
    keys = ("page_id", "window_start")
    slide = 15 * MINUTE
    min_edits = 4
    min_contributors = 2

    def changes(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        stored_edits = self.held.read(
            batch_no, lambda df: _filter_within_hour(df, new_edits)
        )
        affected_edits = salted_join(
            stored_edits, new_edits.select("page_id").distinct(), ["page_id"], "semi"
        )
        panes = (
            affected_edits.unionByName(
                new_edits.withColumn("is_fresh", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("page_id", "contributor", _period_start(self.slide).alias("pane"))
            .agg(F.count("*").alias("edits"), F.bool_or("is_fresh").alias("is_fresh"))
        )
        window_starts = F.sequence(
            F.col("pane") - (HOUR - self.slide), F.col("pane"), F.lit(self.slide)
        )
        windows = (
            panes.withColumn("window_start", F.explode(window_starts))
            .groupBy(*self.keys)
            .agg(
                F.sum("edits").alias("edits"),
                F.count_distinct("contributor").alias("contributors"),
                F.bool_or("is_fresh").alias("is_fresh"),
            )
        )
        # Counts never decrease, so an alert never needs to be retracted.
        is_busy = (F.col("edits") >= self.min_edits) & (
            F.col("contributors") >= self.min_contributors
        )
        return windows.filter(F.col("is_fresh") & is_busy)
