"""Network queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from editlife.plans.history.edits import read_history
from editlife.plans.network import lineage, lookalikes, replacements
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import scratch_folder


def replacement_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an edge table of how often and how quickly contributors replace each other's edits."""
    table = VersionedTable(spark, scratch_folder(spark, "edges"))
    return table.replace(replacements.replacement_edges(read_history(spark, data_dir)))


def replacement_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contributors by PageRank over the replacement graph."""
    return replacements.compute_authority(
        replacements.replacement_edges(read_history(spark, data_dir))
    )


def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of contributors who repeatedly replace each other's edits."""
    return replacements.conflict_groups(
        replacements.replacement_edges(read_history(spark, data_dir))
    )


def editor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of contributors who mostly edit after one another, and compare scores within each."""
    return replacements.communities(read_history(spark, data_dir))


def revision_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each edit along parent links to its root revision."""
    return lineage.revision_lineage(read_history(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of contributors who edit nearly the same set of articles."""
    return lookalikes.lookalike_accounts(read_history(spark, data_dir))
