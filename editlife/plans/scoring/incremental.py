"""Update scores incrementally in batches without recomputing the full history."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.defaults import FEED_END_TIME
from editlife.functions.aggregates import safe_divide
from editlife.functions.epochs import DAY, epoch_seconds, floor_div, utc_month
from editlife.operators.groups import Groups
from editlife.operators.lookups import Spans, join_narrow
from editlife.operators.repeats import find_new_records
from editlife.operators.running import lead_value, previous_non_null
from editlife.plans.history.edits import EDIT_ORDER, EditHistory
from editlife.plans.scoring.lifetimes import life
from editlife.plans.scoring.revisions import REVISION_KEY, select_feed_edits
from editlife.reporting import RunReport
from editlife.sources.batch_table import BatchTable, sum_by_key, upsert_by_key
from editlife.sources.commits import CommitLog, pin_parameter
from editlife.sources.folders import materialize, scratch_scope

_EDIT_COLUMNS = [*REVISION_KEY, "start_epoch", "contributor"]


@dataclass(frozen=True)
class Backlog:
    """Staged ``edits`` to apply from ``first_batch`` onward, and the existing edits (``held``) they may affect."""

    edits: DataFrame
    first_batch: int
    held: DataFrame
    # Page ID ranges covering every batch in the backlog.
    spans: Spans


class RunningScores:
    """Incrementally maintained edits and scores under ``root``, with lifetimes measured up to ``end_time``.

    A page's lifetimes cover the time from its first edit to ``end_time`` without gaps or overlaps. A new edit, even a
    late-arriving one, therefore only subtracts its own lifetime from the preceding stored edit. The stored sums are
    valid for a single ``end_time``, so reopening a root with a different value is rejected.

    Most edits come after their page's latest edit, which is stored as the page's tail. A page's history is read only
    for late or duplicate edits. Tails and edits are sorted by page so that unrelated pages can be skipped. Each
    required history is read once per batch and trimmed to start at the edit preceding the earliest new one.
    Pending batches can share that read through a ``backlog``.
    """

    def __init__(self, spark: SparkSession, root: str, end_time: int = FEED_END_TIME):
        pin_parameter(spark, root, "end_time", end_time)
        self._end_time = end_time
        self._deliveries = CommitLog(spark, f"{root}/deliveries")
        edit_schema = (
            "page_id long, revision_id long, start_epoch long, contributor string"
        )
        self._edits = BatchTable(
            spark, f"{root}/edits", edit_schema, sorted_by=["page_id", *EDIT_ORDER]
        )
        self._tails = BatchTable(
            spark,
            f"{root}/tails",
            f"{edit_schema}, greatest_id long",
            upsert_by_key("page_id"),
            ["page_id"],
        )
        self._totals = BatchTable(
            spark,
            f"{root}/scores",
            "contributor string, score_sum long, score_count long",
            sum_by_key("contributor"),
        )

    def applied_batches(self) -> list[int]:
        return self._totals.batches()

    def applied_labels(self) -> set[str]:
        return set(self._deliveries.finished())

    def scores(self) -> DataFrame:
        score_avg = safe_divide("score_sum", "score_count").alias("score_avg")
        return self._totals.read().select(
            "contributor", "score_sum", score_avg, "score_count"
        )

    def backlog(self, edits: DataFrame, batch_column: str) -> Backlog:
        """Stage pending edits partitioned by ``batch_column`` and prefetch the history that their batches need."""
        batch_no = self._next_batch(edits)
        pending_edits = materialize(
            edits.select(*_EDIT_COLUMNS, batch_column), batch_column
        )
        lower_bounds = materialize(_get_page_lower_bounds(pending_edits))
        spans = Spans.covering(lower_bounds, "page_id")
        tails = self._tails_met(batch_no, lower_bounds, spans)
        existing_edits = tails.select(*_EDIT_COLUMNS).unionByName(
            _get_affected_tail_edits(self._edits.read(batch_no), tails)
        )
        return Backlog(pending_edits, batch_no, materialize(existing_edits), spans)

    def apply(
        self, batch_no: int, edits: DataFrame, backlog: Backlog | None = None
    ) -> None:
        """Apply a batch of timestamped edits idempotently, skipping stored edits and previously applied batches.

        If a ``backlog`` is given, the batch must be a subset of its edits.
        """
        if batch_no in self.applied_batches():
            return
        incoming_edits = edits.filter(F.col("start_epoch") <= self._end_time).select(
            *_EDIT_COLUMNS
        )
        with scratch_scope():
            if self._edits.is_first(batch_no) or batch_no in self._edits.batches():
                incoming_edits = self._edits.merge(
                    batch_no, incoming_edits.dropDuplicates(REVISION_KEY)
                )
            elif not backlog:
                incoming_edits = materialize(
                    incoming_edits.dropDuplicates(REVISION_KEY)
                )
            tails = self._tails_met(
                batch_no,
                _get_page_lower_bounds(incoming_edits),
                backlog.spans if backlog else None,
            )
            existing_edits = self._held_near(batch_no, tails, backlog)
            new_edits = self._edits.merge(
                batch_no,
                lambda: find_new_records(incoming_edits, existing_edits, REVISION_KEY),
            )
            self._tails.merge(batch_no, _new_tails(tails, new_edits))
            self._totals.merge(batch_no, self._score_changes(existing_edits, new_edits))

    def apply_once(
        self, label: str, edits: DataFrame, backlog: Backlog | None = None
    ) -> None:
        """Apply edits as the next batch and commit ``label``, unless that label is already committed."""
        self._deliveries.once(
            label, lambda _: self.apply(self._next_batch(edits), edits, backlog)
        )

    def _next_batch(self, edits: DataFrame) -> int:
        last_batch_no = max(self._edits.batches(), default=-1)
        if last_batch_no >= 0:
            # Recover from an interrupted run that stored this batch's edits but did not score them.
            self.apply(last_batch_no, edits.limit(0))
        return last_batch_no + 1

    def _tails_met(
        self, batch_no: int, lower_bounds: DataFrame, spans: Spans | None
    ) -> DataFrame:
        """Return the tails of pages with incoming edits, joined to those edits' ``lower_bounds``."""
        if self._edits.is_first(batch_no):
            return self._tails.read(batch_no).join(lower_bounds, "page_id")
        matched_tails = self._tails.read(
            batch_no,
            lambda df: _prune_to_pages(df, lower_bounds, spans).join(
                lower_bounds, "page_id"
            ),
        )
        return materialize(matched_tails)

    def _held_near(
        self, batch_no: int, tails: DataFrame, backlog: Backlog | None
    ) -> DataFrame:
        """Return the existing edits that a batch may duplicate or precede, plus the latest remaining edit per page."""
        if self._edits.is_first(batch_no):
            return tails.select(*_EDIT_COLUMNS)
        if backlog:
            existing_edits = backlog.held.unionByName(
                self._edits.appended_since(backlog.first_batch, batch_no)
            )
            affected_edits = _get_affected_tail_edits(
                existing_edits, tails, backlog.spans
            )
        else:
            affected_edits = _get_affected_tail_edits(self._edits.read(batch_no), tails)
        return materialize(
            tails.filter(~_is_affected())
            .select(*_EDIT_COLUMNS)
            .unionByName(affected_edits)
        )

    def _score_changes(
        self, existing_edits: DataFrame, new_edits: DataFrame
    ) -> DataFrame:
        by_page = Groups.measure(existing_edits.unionByName(new_edits), "page_id")
        timeline = existing_edits.withColumn("is_fresh", F.lit(False)).unionByName(
            new_edits.withColumn("is_fresh", F.lit(True))
        )
        lifetime = life(self._end_time)
        new_edit_delta = _score_delta(F.col("contributor"), lifetime, 1)
        predecessor_delta = F.when(
            F.col("held_before").isNotNull(),
            _score_delta(F.col("held_before.contributor"), -lifetime, 0),
        )
        return (
            by_page.split(timeline, _with_neighbours)
            .filter("is_fresh")
            .select(
                F.inline(F.array_compact(F.array(new_edit_delta, predecessor_delta)))
            )
            .groupBy("contributor")
            .agg(
                F.sum("seconds").alias("score_sum"), F.sum("edits").alias("score_count")
            )
        )


def _get_page_lower_bounds(incoming_edits: DataFrame) -> DataFrame:
    """Return the minimum sort key (``first``) and revision ID (``least_id``) of each page's incoming edits."""
    return incoming_edits.groupBy("page_id").agg(
        F.min(F.struct(*EDIT_ORDER)).alias("first"),
        F.min("revision_id").alias("least_id"),
    )


def _is_affected() -> Column:
    return (F.col("first") <= F.struct(*EDIT_ORDER)) | (
        F.col("least_id") <= F.col("greatest_id")
    )


def _get_affected_tail_edits(
    existing_edits: DataFrame, tails: DataFrame, spans: Spans | None = None
) -> DataFrame:
    """For each page with an affected tail, return its deduplicated affected edits and its latest remaining edit."""
    affected_pages = tails.filter(_is_affected()).select("page_id", "first", "least_id")
    return (
        join_narrow(
            _prune_to_pages(existing_edits, affected_pages, spans),
            affected_pages,
            ["page_id"],
        )
        .withColumn("greatest_id", F.col("revision_id"))
        .groupBy("page_id", F.when(_is_affected(), F.col("revision_id")))
        .agg(_last_edit())
        .select("page_id", "last.*")
    )


def _prune_to_pages(
    df: DataFrame, target_pages: DataFrame, spans: Spans | None
) -> DataFrame:
    """Filter ``df`` to page ID ranges covering ``target_pages``. Other pages remain where skipping is not worthwhile.

    If ``spans`` is given, it must cover these pages, and ``target_pages`` is not read.
    """
    return df.filter((spans or Spans.covering(target_pages, "page_id")).meet("page_id"))


def _last_edit() -> Column:
    return F.max(F.struct(*EDIT_ORDER, "contributor")).alias("last")


def _new_tails(tails: DataFrame, new_edits: DataFrame) -> DataFrame:
    new_candidates = new_edits.withColumn("greatest_id", F.col("revision_id"))
    all_candidates = tails.select(*new_candidates.columns).union(new_candidates)
    latest_per_page = all_candidates.groupBy("page_id").agg(
        _last_edit(), F.max("greatest_id").alias("greatest_id")
    )
    return latest_per_page.select("page_id", "last.*", "greatest_id")


def _with_neighbours(timeline: DataFrame, by_page: Groups) -> DataFrame:
    return by_page.scan(
        _collapse_unchanged_days(timeline) if by_page.only_hot else timeline,
        EDIT_ORDER,
        end_epoch=lead_value("start_epoch"),
        held_before=previous_non_null(
            F.when(~F.col("is_fresh"), F.struct("contributor"))
        ),
    )


def _collapse_unchanged_days(timeline: DataFrame) -> DataFrame:
    """Collapse each page's days without new edits to one row each, with the earliest start and latest contributor.

    Scoring a new edit needs nothing else from those days. Hot pages appear in every batch, so this reduces their
    long histories map-side instead of sorting them in full each time.
    """
    edits_with_day = timeline.withColumn("day", floor_div(F.col("start_epoch"), DAY))
    changed_days = (
        edits_with_day.filter("is_fresh")
        .select("page_id", "day", F.lit(True).alias("has_fresh"))
        .distinct()
    )
    return (
        edits_with_day.join(changed_days, ["page_id", "day"], "left")
        .groupBy(
            "page_id",
            "day",
            "is_fresh",
            F.when(F.col("has_fresh"), F.col("revision_id")).alias("kept_id"),
        )
        .agg(
            F.max_by("contributor", F.struct(*EDIT_ORDER)).alias("contributor"),
            F.min("start_epoch").alias("start"),
        )
        .withColumnsRenamed({"kept_id": "revision_id", "start": "start_epoch"})
        .drop("day")
    )


def _score_delta(contributor: Column, seconds: Column, edits: int) -> Column:
    return F.struct(
        contributor.alias("contributor"),
        seconds.alias("seconds"),
        F.lit(edits).alias("edits"),
    )


def apply_feed_by_month(
    running_scores: RunningScores, history: EditHistory, feed: DataFrame
) -> RunReport:
    """Load the stored history, then apply the feed in one batch per UTC month of publication.

    Each month is committed with a checksum of its revision keys. A rerun therefore skips completed months and
    processes only those that an interrupted run missed or whose keys have changed.
    """
    report = RunReport("incremental scores")
    with report.stage("history"):
        running_scores.apply_once("history", history.copies)
    pending_months = _find_pending_months(running_scores, feed)
    if not pending_months:
        return report
    # The timestamp range filter can be pushed down to Parquet; the derived month filter cannot.
    published_at = F.col("published_at")
    end_date = (max(pending_months) + timedelta(days=31)).replace(day=1)
    feed_in_range = feed.filter(
        (published_at >= _utc_midnight(min(pending_months)))
        & (published_at < _utc_midnight(end_date))
    )
    edits = (
        select_feed_edits(feed_in_range)
        .withColumn("month", _month_published())
        .filter(F.col("month").isin(list(pending_months)))
    )
    with scratch_scope():
        with report.stage("backlog"):
            backlog = (
                running_scores.backlog(edits, "month")
                if len(pending_months) > 1
                else None
            )
        for month, label in pending_months.items():
            batch = backlog.edits.filter(F.col("month") == month) if backlog else edits
            with report.stage(f"{month:%Y-%m}"):
                running_scores.apply_once(label, batch, backlog)
    return report


def _find_pending_months(
    running_scores: RunningScores, feed: DataFrame
) -> dict[date, str]:
    """Map each unapplied or changed month in the feed to its commit label, oldest first."""
    key_checksum = F.sum(F.xxhash64(*REVISION_KEY).cast("decimal(28, 0)"))
    checksums = feed.groupBy(_month_published()).agg(key_checksum).collect()
    applied_labels = running_scores.applied_labels()
    labels = {
        month: f"{month:%Y-%m}-{int(checksum) % 2**64:016x}"
        for month, checksum in sorted(checksums)
    }
    return {
        month: label for month, label in labels.items() if label not in applied_labels
    }


def _month_published() -> Column:
    return utc_month(epoch_seconds(F.col("published_at")))


def _utc_midnight(day: date) -> Column:
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


class DumpScoreTable:
    """A score table under ``root`` that is updated between dumps by upserting only the changed rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = BatchTable(
            spark,
            root,
            "contributor string, score_sum long, score_count long",
            upsert_by_key("contributor"),
        )

    def scores(self) -> DataFrame:
        return self._table.read()

    def advance(self, history: EditHistory, as_of: int) -> DataFrame:
        """Update the table to the scores at ``as_of`` and return the change for every contributor."""
        capped_lifetime = F.least("life", as_of - F.col("start_epoch"))
        new_scores = (
            history.named_edits.filter(F.col("start_epoch") <= as_of)
            .groupBy("contributor")
            .agg(
                F.sum(capped_lifetime).alias("new_sum"), F.count("*").alias("new_count")
            )
        )
        old_scores = self._table.read(before=as_of).toDF(
            "contributor", "old_sum", "old_count"
        )
        is_unchanged = (F.col("old_sum") == F.col("new_sum")) & (
            F.col("old_count") == F.col("new_count")
        )
        action = (
            F.when(F.col("old_count").isNull(), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        changes = materialize(
            new_scores.join(old_scores, "contributor", "left").select(
                "contributor",
                action.alias("action"),
                "old_sum",
                "old_count",
                "new_sum",
                "new_count",
                (
                    safe_divide("new_sum", "new_count")
                    - safe_divide("old_sum", "old_count")
                ).alias("avg_change"),
            )
        )
        upserts = changes.filter(F.col("action") != "unchanged")
        self._table.merge(
            as_of,
            upserts.withColumnsRenamed(
                {"new_sum": "score_sum", "new_count": "score_count"}
            ),
        )
        return changes
