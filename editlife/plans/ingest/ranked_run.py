"""Restartable end-to-end pipeline from raw dumps to the published ranking."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from editlife.plans.ingest.conversion import add_dumps, report_contents
from editlife.plans.scoring.scores import (
    ScoringRules,
    contributor_scores,
    rank_by_total,
)
from editlife.reporting import RunReport
from editlife.sources.commits import CommitLog
from editlife.sources.database import Database
from editlife.sources.folders import scratch_scope
from editlife.sources.page_store import PageStore

RANKED_TABLE = "ranked_contributors"

_PART_NAME = "dumps"


def rank_from_dumps(
    spark: SparkSession,
    dump_paths: Sequence[str],
    dump_time: int,
    output: str,
    database: Database,
    table: str = RANKED_TABLE,
) -> RunReport:
    """Ingest into ``output/store``, score into ``output/scores`` and publish the ranking.

    Completed ingest and scoring stages are skipped on a rerun. An output folder is tied to one set of dumps.
    Running with a different dump time reuses its store and recomputes the scores.
    """
    report = RunReport("rank from dumps")
    store = PageStore(spark, f"{output}/store")
    if _PART_NAME not in store.parts():
        add_dumps(dump_paths, store, _PART_NAME, report)
        report_contents(store, report)

    def write_scores(folder: str) -> None:
        with report.stage("score"), scratch_scope():
            rank_by_total(
                contributor_scores(store.pages(), ScoringRules(dump_time))
            ).write.parquet(folder)

    scores_path = CommitLog(spark, f"{output}/scores").once(
        f"as-of-{dump_time}", write_scores
    )
    with report.stage("publish"):
        database.overwrite(table, spark.read.parquet(scores_path))
    with report.stage("read back"):
        report.record({"rows": database.count(table)})
    return report
