"""Page store queries over a data directory. Queries that modify the store write to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.history.edits import read_history
from editlife.plans.store import audit, compaction, deliveries, estimates, updates
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import scratch_folder
from editlife.sources.page_store import PageStore
from editlife.sources.tables import read_histories, read_table, table_path


def _stored(spark: SparkSession, data_dir: str) -> PageStore:
    return PageStore(spark, table_path(data_dir, "page_histories"))


def _create_scratch_store(spark: SparkSession) -> PageStore:
    return PageStore(spark, f"{scratch_folder(spark, 'pages')}/store")


def audit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing timestamps and broken parent links for each stored page."""
    return audit.audit_histories(read_histories(spark, data_dir))


def compact_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store and return the resulting revisions."""
    target = _create_scratch_store(spark)
    compaction.compact_store(_stored(spark, data_dir), target)
    return compaction.read_compacted_revisions(target)


def upsert_redumped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer page files into the store and return a summary for every page."""
    return updates.upsert_pages(
        _stored(spark, data_dir),
        read_table(spark, data_dir, "page_files"),
        _create_scratch_store(spark),
    )


def diff_redumped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that were added, deleted or anonymised between the store and the newer page files."""
    return updates.diff_redump(
        read_histories(spark, data_dir), read_table(spark, data_dir, "page_files")
    )


def merge_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's revisions into the store and return a summary for every page in the feed."""
    return updates.merge_feed(
        _stored(spark, data_dir),
        read_table(spark, data_dir, "revision_feed"),
        _create_scratch_store(spark),
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent revisions missing from both the feed and the store."""
    return deliveries.find_missing_parents(
        read_histories(spark, data_dir), read_table(spark, data_dir, "revision_feed")
    )


def page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and namespace changes detected in the feed."""
    return deliveries.find_page_moves(read_table(spark, data_dir, "revision_feed"))


def approx_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store's revision, article and contributor counts in a single pass."""
    return estimates.estimate_store_size(read_histories(spark, data_dir))


def approx_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contributors per month and trailing year from stored monthly sketches."""
    table = VersionedTable(spark, scratch_folder(spark, "monthly-sketches"))
    return estimates.estimate_active_contributors(
        table.replace(estimates.build_monthly_sketches(read_histories(spark, data_dir)))
    )


def approx_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edit lifetime quantiles per year for registered and anonymous editors."""
    return estimates.lifetime_quantiles(read_history(spark, data_dir))


def approx_heavy_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors with an estimated 0.5% or more of all article revisions."""
    return estimates.find_heavy_hitters(read_histories(spark, data_dir))
