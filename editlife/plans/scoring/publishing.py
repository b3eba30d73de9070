"""Scoring jobs that read page stores, write a database table and verify it by reading it back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.plans.history.edits import EditHistory
from editlife.plans.scoring.flags import (
    flag_low_persistence,
    find_shortest_replaced_edits,
)
from editlife.plans.scoring.revisions import article_revisions
from editlife.plans.scoring.scores import ScoringRules, contributor_scores
from editlife.reporting import RunReport
from editlife.sources.database import Database
from editlife.sources.page_store import read_pages

SCORE_TABLE = "contributor_scores"
REVISION_TABLE = "article_revisions"
FLAG_TABLE = "flagged_contributors"
EVIDENCE_TABLE = "flagged_edits"
RUNNING_TABLE = "running_scores"


def publish_scores(
    spark: SparkSession,
    store_paths: Sequence[str],
    database: Database,
    table: str = SCORE_TABLE,
    rules: ScoringRules = ScoringRules(),
) -> RunReport:
    """Score all page stores as a single dataset and overwrite the score table."""
    report = RunReport("score")
    with report.stage("load, score and write"):
        database.overwrite(
            table, contributor_scores(read_pages(spark, *store_paths), rules)
        )
    with report.stage("read back"):
        report.preview(database.read(table), [F.desc("score_sum")])
        report.record({"rows": database.count(table)})
    return report


def read_scores(database: Database, table: str = SCORE_TABLE) -> DataFrame:
    return database.read(table, split_on="score_sum")


def export_revisions(
    spark: SparkSession,
    store_paths: Sequence[str],
    database: Database,
    table: str = REVISION_TABLE,
) -> RunReport:
    """Overwrite a working table with one row per article revision, for ad hoc SQL analysis."""
    report = RunReport("export revisions")
    revisions = article_revisions(read_pages(spark, *store_paths))
    with report.stage("write"):
        database.overwrite(table, revisions)
    with report.stage("read back"):
        report.record({"rows": database.count(table)})
    return report


def read_revisions(database: Database, table: str = REVISION_TABLE) -> DataFrame:
    return database.read(table, split_on="start_epoch")


def publish_flags(
    scores: DataFrame, database: Database, history: EditHistory | None = None
) -> RunReport:
    """Overwrite the flagged contributors table and, if ``history`` is given, the table of edits to review first."""
    report = RunReport("flag")
    with report.stage("flag"):
        database.overwrite(FLAG_TABLE, flag_low_persistence(scores))
    if history:
        with report.stage("gather evidence"):
            flagged = database.read(FLAG_TABLE, split_on="score_count")
            database.overwrite(
                EVIDENCE_TABLE, find_shortest_replaced_edits(history.edits, flagged)
            )
    return report
