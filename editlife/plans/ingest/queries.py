"""Ingest queries over a data folder. Each writes to a scratch folder and reads the result back."""

from pyspark.sql import DataFrame, SparkSession

from editlife.defaults import DUMP_TIME
from editlife.plans.ingest import conversion, inspection, ranked_run, shards, splitting
from editlife.plans.scoring.publishing import read_scores
from editlife.plans.scoring.scores import contributor_scores
from editlife.reporting import RunReport
from editlife.session import run_concurrently
from editlife.sources.commits import VersionedTable
from editlife.sources.database import output_database
from editlife.sources.dumps import read_dump_groups, read_dump_lines
from editlife.sources.folders import scratch_folder
from editlife.sources.page_store import SOURCE_COLUMN, PageStore, read_pages
from editlife.sources.tables import read_table, table_path


def _build_store_from_files(spark: SparkSession, data_dir: str) -> PageStore:
    output = f"{scratch_folder(spark, 'converted')}/store"
    conversion.convert_page_files(spark, table_path(data_dir, "page_files"), output)
    return PageStore(spark, output)


def _build_store_from_dumps(spark: SparkSession, data_dir: str) -> PageStore:
    output = f"{scratch_folder(spark, 'ingested')}/store"
    conversion.ingest_dumps(spark, [table_path(data_dir, "dump_lines")], output)
    return PageStore(spark, output)


def split_dump_into_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dumps into one self-contained, numbered XML document per page."""
    output = f"{scratch_folder(spark, 'split')}/documents"
    splitting.split_dumps(spark, [table_path(data_dir, "dump_lines")], output)
    return splitting.read_documents(spark, output)


def audit_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's page counts and indicators of truncation, corruption and oversized pages."""
    return splitting.audit_dumps(
        read_dump_lines(spark, table_path(data_dir, "dump_lines"))
    )


def dump_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump's pages that fall outside the id range in its file name or also appear in another dump."""
    return splitting.audit_id_ranges(
        *read_dump_groups(spark, table_path(data_dir, "dump_lines"))
    )


def convert_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the page files into a page store and return its revisions."""
    return conversion.flatten_stored_revisions(
        _build_store_from_files(spark, data_dir).pages(text=True)
    )


def convert_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the page files and return a summary per shard. Pass an earlier run's ``output`` to resume it."""
    output = output or f"{scratch_folder(spark, 'shards')}/store"
    shards.convert_shards(spark, table_path(data_dir, "page_files"), output)
    return shards.summarize_shards(
        read_table(spark, data_dir, "page_files"), PageStore(spark, output)
    )


def ingest_dump_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into a page store and return the ingestion outcome of each page."""
    return conversion.reconcile_source_documents(
        _build_store_from_dumps(spark, data_dir)
    ).withColumnRenamed(SOURCE_COLUMN, "page_file")


def quarantine_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the page files that would lose data in conversion and list them with their rejection reasons."""
    table = VersionedTable(spark, scratch_folder(spark, "quarantine"))
    return inspection.quarantine_files(
        read_table(spark, data_dir, "page_files"), table, RunReport("quarantine")
    )


def salvage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the valid revisions from the page files that conversion rejects."""
    return inspection.salvage_revisions(
        inspection.find_invalid_files(read_table(spark, data_dir, "page_files"))
    )


def xml_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML elements present in the page files."""
    return inspection.profile_xml_elements(read_table(spark, data_dir, "page_files"))


def dump_to_ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job on the dumps and return the published contributor ranking."""
    database = output_database(spark)
    ranked_run.rank_from_dumps(
        spark,
        [table_path(data_dir, "dump_lines")],
        DUMP_TIME,
        scratch_folder(spark, "ranked"),
        database,
    )
    return read_scores(database, ranked_run.RANKED_TABLE)


def score_across_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores over the union of three stores: the stored histories, the converted page files and the dumps."""
    store_builders = [_build_store_from_files, _build_store_from_dumps]
    store_roots = run_concurrently(
        spark, lambda build: build(spark, data_dir).root, store_builders, at_once=2
    )
    return contributor_scores(
        read_pages(spark, table_path(data_dir, "page_histories"), *store_roots)
    )
