"""Streaming per-contributor tables, where a late edit can update rows written much earlier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from editlife.defaults import FEED_END_TIME
from editlife.functions.aggregates import explode_range
from editlife.functions.epochs import MINUTE, floor_div
from editlife.operators.groups import Groups, salted_join
from editlife.operators.lookups import Spans
from editlife.operators.running import lag_value, running_count
from editlife.plans.scoring.incremental import RunningScores
from editlife.plans.scoring.revisions import select_feed_edits
from editlife.sources.batch_table import TOMBSTONE_COLUMN
from editlife.sources.folders import materialize
from editlife.streaming.jobs import EditJob, StreamJob

# An inactivity gap longer than this starts a new session.
SESSION_GAP = 30 * MINUTE

_EXTENT = ["session_start", "session_end"]
_SLOT = ["contributor", "slot"]


class LiveScores(StreamJob):
    """Maintain contributor lifetime scores up to ``end_time``, updating them after every batch."""

    def __init__(self, spark: SparkSession, root: str, end_time: int = FEED_END_TIME):
        super().__init__(spark, root)
        self._running = RunningScores(spark, self.root, end_time)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        edits = select_feed_edits(stream).select(
            "page_id", "revision_id", "start_epoch", "contributor"
        )
        return edits.writeStream.foreachBatch(
            lambda batch, batch_no: self._running.apply(batch_no, batch)
        )

    def result(self) -> DataFrame:
        return self._running.scores()


class EditSessions(EditJob):
    """Sessionize each contributor's edits. A late edit can bridge two sessions, which are then merged."""

    held_columns = (
        "revision_id long, page_id long, contributor string, start_epoch long"
    )
    columns = "contributor string, session_start long, session_end long, edits long, pages long"
    keys = ("contributor", "session_start")
    sorted_by = ("session_end", "contributor")

    def used(self, edits: DataFrame) -> DataFrame:
        return edits.dropna(subset="contributor")

    def changes(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        """Recompute only the sessions that are close in time to a new edit by the same contributor."""
        if self.held.is_first(batch_no):
            return Groups.measure(new_edits, "contributor").split(
                new_edits, edit_sessions
            )
        stale_sessions = materialize(self._sessions_near(batch_no, new_edits))
        candidates = self.held.read(batch_no).filter(
            Spans.covering(stale_sessions, *_EXTENT).meet("start_epoch")
        )
        slots = salted_join(
            _explode_time_slots(candidates, "start_epoch", "start_epoch"),
            _explode_time_slots(stale_sessions, *_EXTENT),
            _SLOT,
        )
        affected_edits = slots.filter(
            F.col("start_epoch").between(*map(F.col, _EXTENT))
        ).select(*new_edits.columns)
        edits = materialize(affected_edits).unionByName(new_edits)
        # A tombstone keeps its session's time range, so any read that matches the session also sees its deletion.
        return (
            Groups.measure(edits, "contributor")
            .split(edits, edit_sessions)
            .unionByName(stale_sessions, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                *(F.max(name).alias(name) for name in ["session_end", "edits", "pages"])
            )
            .withColumn(TOMBSTONE_COLUMN, F.col("edits").isNull())
        )

    def _sessions_near(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        """Find sessions near new edits. Sessions only grow until deleted, so a range filter keeps later changes too."""
        time_ranges = Spans.covering(new_edits, "start_epoch").widened(SESSION_GAP)
        sessions = self.table.read(
            batch_no, lambda changes: changes.filter(time_ranges.meet(*_EXTENT))
        )
        affected_slots = (
            _explode_time_slots(
                new_edits, "start_epoch", "start_epoch", reach=SESSION_GAP
            )
            .select(*_SLOT)
            .distinct()
        )
        return (
            _explode_time_slots(sessions, *_EXTENT)
            .join(affected_slots, _SLOT, "semi")
            .select("contributor", *_EXTENT)
            .distinct()
        )


def _explode_time_slots(
    df: DataFrame, start_col: str, end_col: str, reach: int = 0
) -> DataFrame:
    """Explode to one row per time ``slot`` from ``start_col`` to ``end_col``, padded by ``reach`` seconds.

    A slot is too short to overlap two sessions of the same contributor.
    """
    bounds = floor_div(F.col(start_col) - reach, SESSION_GAP), floor_div(
        F.col(end_col) + reach, SESSION_GAP
    )
    return df.withColumn("slot", explode_range(*bounds))


def edit_sessions(edits: DataFrame, by_contributor: Groups) -> DataFrame:
    """Sessionize deduplicated edits, returning each session's first and last edit time, edit count and page count."""
    order_by = ["start_epoch", "revision_id"]
    with_previous = by_contributor.scan(
        edits, order_by, previous_start=lag_value("start_epoch")
    )
    sessionized = by_contributor.scan(
        with_previous,
        order_by,
        session_no=running_count(
            F.col("start_epoch") - F.col("previous_start") > SESSION_GAP
        ),
    )
    return (
        sessionized.groupBy("contributor", "session_no")
        .agg(
            F.min("start_epoch").alias("session_start"),
            F.max("start_epoch").alias("session_end"),
            F.count("*").alias("edits"),
            F.count_distinct("page_id").alias("pages"),
        )
        .drop("session_no")
    )
