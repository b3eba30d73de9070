"""Streaming alerts that flag individual edits for moderator review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from editlife.defaults import QUICK_SECONDS
from editlife.functions.text import text_digest
from editlife.operators.groups import Groups, salted_join, scan
from editlife.operators.lookups import Spans
from editlife.operators.running import lead_value, previous_non_null
from editlife.plans.scoring.revisions import select_feed_edits
from editlife.sources.batch_table import BatchTable
from editlife.sources.folders import materialize, scratch_scope
from editlife.streaming.jobs import EditJob, StreamJob, insert_new_revisions

_EDIT_LINK_SCHEMA = "page_id long, revision_id long, parent_id long, contributor string, start_epoch long"


class _ParentChildJob(EditJob):
    """Base class for jobs that join revisions to their parents, which may arrive in either order."""

    held_by = "revision_id"

    def family(
        self, batch_no: int, new_edits: DataFrame, generations: int
    ) -> DataFrame:
        """Return ``new_edits``, flagged ``is_fresh``, plus stored ancestors and descendants within ``generations``."""
        stored_edits = self.held.read(batch_no)
        related = new_edits.limit(0)
        ancestors = new_edits
        descendants = new_edits
        for _ in range(0 if self.held.is_first(batch_no) else generations):
            ancestors = materialize(
                _find_linked_edits(stored_edits, "revision_id", ancestors, "parent_id")
            )
            descendants = materialize(
                _find_linked_edits(
                    stored_edits, "parent_id", descendants, "revision_id"
                )
            )
            related = related.unionByName(ancestors).unionByName(descendants)
        existing = related.dropDuplicates(["revision_id"]).withColumn(
            "is_fresh", F.lit(False)
        )
        return new_edits.withColumn("is_fresh", F.lit(True)).unionByName(existing)


def _find_linked_edits(
    stored: DataFrame, stored_key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Return ``stored`` edits whose ``stored_key`` matches the ``lookup_key`` of a ``lookup`` edit on the same page."""
    keys = lookup.select("page_id", F.col(lookup_key).alias(stored_key)).distinct()
    return salted_join(
        stored.filter(Spans.covering(lookup, lookup_key).meet(stored_key)),
        keys,
        keys.columns,
        "semi",
    )


def _with_parent(
    children: DataFrame, parents: DataFrame, by_parent: Groups
) -> DataFrame:
    """Join each child to its parent, adding the full parent row as the struct column ``parent``."""
    parent_lookup = parents.select(
        "page_id",
        F.col("revision_id").alias("parent_id"),
        F.struct("*").alias("parent"),
    )
    return by_parent.join(children, parent_lookup, spread_by=F.col("revision_id"))


class QuickReplacements(_ParentChildJob):
    """Edits that somebody else's child revision overwrote within the hour."""

    held_columns = _EDIT_LINK_SCHEMA
    columns = "child_id long, page_id long, revision_id long, contributor string, child_contributor string, life long"

    def used(self, edits: DataFrame) -> DataFrame:
        return edits.dropna(subset="contributor")

    def changes(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        edits = self.family(batch_no, new_edits, generations=1)
        pairs = _with_parent(
            edits, edits, Groups.measure(edits, "page_id", "parent_id")
        )
        lifetime = F.col("start_epoch") - F.col("parent.start_epoch")
        is_other_contributor = F.col("contributor") != F.col("parent.contributor")
        is_new = F.col("is_fresh") | F.col("parent.is_fresh")
        return pairs.filter(
            is_new & lifetime.between(0, QUICK_SECONDS - 1) & is_other_contributor
        ).select(
            F.col("revision_id").alias("child_id"),
            "page_id",
            F.col("parent_id").alias("revision_id"),
            "parent.contributor",
            F.col("contributor").alias("child_contributor"),
            lifetime.alias("life"),
        )


class Reverts(_ParentChildJob):
    """Detect edits that restore the text their parent replaced. State stores digests instead of full text."""

    held_columns = f"{_EDIT_LINK_SCHEMA}, digest binary"
    columns = (
        "revision_id long, page_id long, contributor string, "
        "undone_id long, undone_contributor string, seconds_to_revert long"
    )

    def used(self, edits: DataFrame) -> DataFrame:
        return edits.dropna(subset="text").withColumn(
            "digest", text_digest(F.col("text"))
        )

    def changes(self, batch_no: int, new_edits: DataFrame) -> DataFrame:
        edits = self.family(batch_no, new_edits, generations=2)
        by_parent = Groups.measure(edits, "page_id", "parent_id")
        digest = F.col("digest")
        text_changes = _with_parent(edits, edits, by_parent).filter(
            digest != F.col("parent.digest")
        )
        reverts = _with_parent(edits, text_changes, by_parent).filter(
            digest == F.col("parent.parent.digest")
        )
        return reverts.filter(
            F.col("is_fresh")
            | F.col("parent.is_fresh")
            | F.col("parent.parent.is_fresh")
        ).select(
            "revision_id",
            "page_id",
            "contributor",
            F.col("parent_id").alias("undone_id"),
            F.col("parent.contributor").alias("undone_contributor"),
            (F.col("start_epoch") - F.col("parent.start_epoch")).alias(
                "seconds_to_revert"
            ),
        )


class Watchlist(StreamJob):
    """Queue edits by contributors whose latest verdict as of the edit time marks them as bad actors."""

    def __init__(self, spark: SparkSession, root: str, verdicts: DataFrame):
        super().__init__(spark, root)
        self._verdicts = verdicts
        schema = "revision_id long, page_id long, contributor string, start_epoch long, verdict_id long"
        self._queue = BatchTable(
            spark, f"{self.root}/queue", schema, sorted_by=["revision_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        periods = materialize(get_watch_periods(self._verdicts))

        def enqueue(edits: DataFrame, batch_no: int) -> None:
            with scratch_scope():
                insert_new_revisions(
                    self._queue,
                    batch_no,
                    filter_edits_in_periods(edits, periods),
                    "revision_id",
                )

        edits = select_feed_edits(stream).select(
            "revision_id", "page_id", "contributor", "start_epoch", "edited_at"
        )
        return edits.dropna(subset="contributor").writeStream.foreachBatch(enqueue)

    def result(self) -> DataFrame:
        return self._queue.read()


def get_watch_periods(verdicts: DataFrame) -> DataFrame:
    """Return each bad-actor verdict, valid from ``decided_at`` to ``until`` (the next verdict's time, if any)."""
    decided = verdicts.dropna(subset="is_bad")
    periods = scan(
        decided,
        ["contributor"],
        ["decided_at", "verdict_id"],
        until=lead_value("decided_at"),
    )
    return periods.filter("is_bad").drop("is_bad")


def filter_edits_in_periods(edits: DataFrame, periods: DataFrame) -> DataFrame:
    """Return edits whose ``edited_at`` is in one of their contributor's watch periods, with its ``verdict_id``.

    ``periods`` comes from ``get_watch_periods``. This as-of join sorts one timeline per contributor, only for those
    with both edits and periods, which avoids joining each edit to all of its contributor's periods.
    """
    candidates = materialize(
        salted_join(
            edits, periods.select("contributor").distinct(), ["contributor"], "semi"
        )
    )
    period_starts = salted_join(
        periods, candidates.select("contributor").distinct(), ["contributor"], "semi"
    ).select(
        "contributor",
        F.col("decided_at").alias("edited_at"),
        F.struct("verdict_id", "until").alias("period"),
    )
    timeline = candidates.unionByName(
        period_starts, allowMissingColumns=True
    ).withColumn("is_edit", F.isnull("period"))
    with_latest_period = Groups.measure(timeline, "contributor").scan(
        timeline, ["edited_at", "is_edit", "period"], latest=previous_non_null("period")
    )
    is_outside_period = F.coalesce(
        F.col("edited_at") >= F.col("latest.until"), F.isnull("latest")
    )
    return with_latest_period.filter(F.col("is_edit") & ~is_outside_period).select(
        *edits.columns, "latest.verdict_id"
    )
