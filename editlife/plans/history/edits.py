"""The deduplicated article edit history with edit lifetimes, used as the input to all analyses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.defaults import DUMP_TIME, QUICK_SECONDS
from editlife.functions.aggregates import count_where, struct_fields, min_row_by
from editlife.operators.groups import Groups
from editlife.operators.lookups import KeySet
from editlife.operators.partitioning import spread
from editlife.operators.running import WindowCalculation, lead_value, running_row_number
from editlife.plans.scoring.lifetimes import life
from editlife.plans.scoring.revisions import (
    REVISION_KEY,
    article_revisions,
    filter_articles,
    measure_histories,
    measure_texts,
)
from editlife.reporting import RunReport
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import materialize, materialize_with_aggregates
from editlife.sources.tables import read_histories

TextFeature = Callable[[Column], Column]

EDIT_ORDER = ["start_epoch", "revision_id"]

# Deduplication keeps the first row per revision in this sort order, with text as the final tiebreaker.
_DEDUP_ORDER = ["start_epoch", "contributor", "is_registered", "parent_id"]

# Below this size per core, Spark reads a store with fewer input splits than half the number of cores.
_SCAN_BYTES_PER_CORE = 2 * 1024**2


@dataclass(frozen=True)
class PageTimelines:
    """Full histories of a subset of pages for ``EditHistory.per_page``. ``copies`` holds the deduplicated revisions."""

    copies: DataFrame
    by_page: Groups
    dump_time: int

    def placed(self, **columns: WindowCalculation) -> DataFrame:
        """Return the revisions with their position in the page history, lifetime and any extra window ``columns``.

        ``position`` is 1-based. ``life`` is the time until the next edit (identified by ``next_revision_id`` and
        ``next_contributor``), or until the dump for the page's latest edit, which is flagged ``is_live``.
        ``is_short`` flags edits replaced by another contributor (``is_replaced_by_other``) within an hour.
        """
        sequenced_edits = self.along(
            self.copies,
            position=running_row_number(),
            end_epoch=lead_value("start_epoch"),
            next_revision_id=lead_value("revision_id"),
            next_contributor=lead_value("contributor"),
            **columns,
        )
        is_live = F.col("end_epoch").isNull()
        is_replaced_by_other = ~is_live & ~F.col("contributor").eqNullSafe(
            F.col("next_contributor")
        )
        lifetime = life(self.dump_time)
        derived = {
            "life": lifetime,
            "is_live": is_live,
            "is_replaced_by_other": is_replaced_by_other,
        }
        return sequenced_edits.withColumns(
            {**derived, "is_short": is_replaced_by_other & (lifetime < QUICK_SECONDS)}
        )

    def along(self, edits: DataFrame, **columns: WindowCalculation) -> DataFrame:
        """Add window columns to ``edits`` of these pages, partitioned by page and ordered by ``EDIT_ORDER``."""
        return self.by_page.scan(edits, EDIT_ORDER, **columns)


@dataclass(frozen=True)
class EditHistory:
    """The article edits in ``pages`` up to ``dump_time``. Revision text is read only when requested."""

    pages: DataFrame
    dump_time: int = DUMP_TIME
    text_features: Mapping[str, TextFeature] | None = None
    whole_texts: bool = False

    def with_features(self, **features: TextFeature) -> "EditHistory":
        """Return a history with text features such as length, computed during the scan to avoid shuffling text."""
        return EditHistory(self.pages, self.dump_time, text_features=features)

    def with_texts(self) -> "EditHistory":
        """Return a history that includes each edit's ``text``."""
        return EditHistory(self.pages, self.dump_time, whole_texts=True)

    @cached_property
    def by_page(self) -> Groups:
        return (measure_texts if self.whole_texts else measure_histories)(
            filter_articles(self.pages)
        )

    def per_page(self, transform: Callable[[PageTimelines], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the page histories. It must process each page independently.

        Non-skewed pages need only one shuffle, which covers both deduplication and the transform.
        """

        def apply_transform(deduplicated: DataFrame, by_page: Groups) -> DataFrame:
            return transform(PageTimelines(deduplicated, by_page, self.dump_time))

        def deduplicate_and_transform(
            revisions: DataFrame, by_page: Groups
        ) -> DataFrame:
            return apply_transform(
                _deduplicate_revisions(by_page.gathered(revisions)), by_page
            )

        if self.text_features:
            return self.by_page.split(self.copies, apply_transform)
        return self.by_page.split(
            self._usable(self.pages, self.whole_texts), deduplicate_and_transform
        )

    @cached_property
    def copies(self) -> DataFrame:
        """Valid, deduplicated revisions, for operations that need no ordering within a page."""
        if self.text_features:
            return self._copies_with_features(self.text_features)
        return _deduplicate_revisions(self._usable(self.pages, self.whole_texts))

    @cached_property
    def edits(self) -> DataFrame:
        """All edits, with the columns added by ``PageTimelines.placed``."""
        return self.per_page(PageTimelines.placed)

    @property
    def named_edits(self) -> DataFrame:
        """``edits`` excluding rows with a hidden (null) contributor."""
        return self.edits.filter(F.col("contributor").isNotNull())

    def texts_of(self, keys: KeySet) -> DataFrame:
        """Return the key and ``text`` of the deduplicated edits matching ``keys``. May include false positives."""
        return _deduplicate_revisions(
            keys.candidates(self._usable(self.pages, text=True))
        ).select(*REVISION_KEY, "text")

    def drop_reasons(self) -> DataFrame:
        """Count stored article revisions by drop ``reason``. Valid revisions have a null reason."""
        return (
            article_revisions(self.pages)
            .groupBy(self._drop_reason().alias("reason"))
            .count()
        )

    def _drop_reason(self) -> Column:
        return (
            F.when(F.col("page_id").isNull(), "no page id")
            .when(F.col("revision_id").isNull(), "no revision id")
            .when(F.col("start_epoch").isNull(), "undated")
            .when(F.col("start_epoch") > self.dump_time, "after the dump")
        )

    def _usable(self, pages: DataFrame, text: bool) -> DataFrame:
        revisions = article_revisions(pages, text).drop("title")
        return revisions.filter(
            F.col("page_id").isNotNull() & self._drop_reason().isNull()
        )

    def _copies_with_features(self, features: Mapping[str, TextFeature]) -> DataFrame:
        """Compute features and deduplicate, rereading text as a tiebreaker only where duplicates' features conflict."""
        feature_columns = {
            name: feature(F.col("text")) for name, feature in features.items()
        }
        has_conflict = F.min(F.struct(*features)) != F.max(F.struct(*features))
        deduplicated, (conflict_count,) = materialize_with_aggregates(
            self._usable(spread(self.pages, _SCAN_BYTES_PER_CORE), text=True)
            .withColumns(feature_columns)
            .groupBy(*REVISION_KEY)
            .agg(
                min_row_by(_DEDUP_ORDER, list(features)).alias("copy"),
                has_conflict.alias("differs"),
            )
            .select(
                *REVISION_KEY,
                *struct_fields("copy", [*_DEDUP_ORDER, *features]),
                "differs",
            ),
            count_where(F.col("differs")),
        )
        consistent = deduplicated.filter(~F.col("differs")).drop("differs")
        conflicting = deduplicated.filter("differs")
        if not conflict_count:
            return consistent
        conflict_keys = conflicting.select(*REVISION_KEY)
        candidates = KeySet(conflict_keys).candidates(
            self._usable(self.pages, text=True)
        )
        resolved = _deduplicate_revisions(
            candidates.join(conflict_keys, REVISION_KEY, "semi")
        )
        return consistent.unionByName(
            materialize(resolved.withColumns(feature_columns).drop("text"))
        )


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    sort_columns = [
        name for name in [*_DEDUP_ORDER, "text"] if name in revisions.columns
    ]
    deduplicated = revisions.groupBy(*REVISION_KEY).agg(
        min_row_by(sort_columns).alias("copy")
    )
    return deduplicated.select(*REVISION_KEY, *struct_fields("copy", sort_columns))


def read_history(spark: SparkSession, data_dir: str, text: bool = False) -> EditHistory:
    return EditHistory(read_histories(spark, data_dir, text))


def write_clean_edits(
    history: EditHistory, table: VersionedTable, report: RunReport
) -> DataFrame:
    """Overwrite ``table`` with the cleaned edits and their text, report drop counts, and return the stored rows."""
    columns = [
        "position",
        "parent_id",
        "contributor",
        "is_registered",
        "start_epoch",
        "life",
        "is_live",
        "text",
    ]
    with report.stage("clean and write"):
        stored_edits = table.replace(
            history.with_texts().edits.select(*REVISION_KEY, *columns)
        )
    with report.stage("count"):
        drop_counts = dict(history.drop_reasons().collect())
        edit_count = stored_edits.count()
        drop_counts["repeat"] = drop_counts.pop(None, 0) - edit_count
    report.record({"edits": edit_count, "dropped": drop_counts})
    return stored_edits
