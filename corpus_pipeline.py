"""Pipeline that converts raw documents into token files for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the full output of the
previous stage and writes its result to Parquet before the next one starts. Losing an executor therefore recomputes
only part of one stage, and rerunning the same command resumes an interrupted run. Every stage treats null text as
empty and returns no rows for empty input. All stages except the last preserve the input columns and their values.
"""

import argparse
import logging
import zlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.llm import queries
from editlife.llm.decontamination import decontaminate
from editlife.llm.mixing import mixed
from editlife.llm.quality import filter_by_quality
from editlife.llm.simhash import without_near_duplicates
from editlife.reporting import RunReport, log
from editlife.session import get_session, session_settings
from editlife.sources.commits import CommitLog, pin_parameter
from editlife.sources.folders import (
    LARGE_ROW_OPTIONS,
    as_uri,
    scratch_folder,
    scratch_scope,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on the labelled subset. Keep all rows if there are no labels."""
    return filter_by_quality(
        queries.repartition_across_cores(docs),
        queries.fit_quality_model(spark, docs, sf_dir),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row per cluster (lowest id). Texts with no words form a single cluster."""
    return without_near_duplicates(queries.repartition_across_cores(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where benchmark n-grams cover at least 5% of the words. Texts with no words are kept."""
    return decontaminate(
        queries.repartition_across_cores(docs),
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated rows keep their ``doc_id``."""
    return mixed(queries.repartition_across_cores(docs), queries.SOURCE_MIX)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to the token files and return each row's location and checksum."""
    return queries.export_and_read_tokens(spark, queries.repartition_across_cores(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` using a scratch folder, and return the final stage's output."""
    return _read_stage_rows(
        spark, run_pipeline(spark, sf_dir, scratch_folder(spark, "pipeline"))
    )


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Run the stages not yet committed in ``output`` and return the final stage's folder.

    That folder contains the stage's ``rows`` and, unless the session config overrides their location, the token files
    in ``tokens``. When a stage finishes, its scratch tables are deleted, along with its input if this run wrote it.
    """
    pin_parameter(spark, output, "input", zlib.crc32(as_uri(spark, sf_dir).encode()))
    commit_log = CommitLog(spark, output)
    report = RunReport("corpus pipeline")
    folder = None
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_id = f"{stage_number}-{name}"
        with report.stage(name):
            folder = commit_log.once(
                stage_id, partial(_write_stage, spark, sf_dir, stage, folder)
            )
        commit_log.discard_own(keep=[stage_id])
    return folder


def _write_stage(
    spark: SparkSession, sf_dir: str, stage: Stage, earlier: str | None, folder: str
) -> None:
    docs = (
        _read_stage_rows(spark, earlier)
        if earlier
        else queries.read_corpus_table(spark, sf_dir, "documents")
    )
    with scratch_scope(), session_settings(
        spark, {queries.TOKEN_FOLDER_SETTING: _resolve_token_folder(spark, folder)}
    ):
        stage(spark, docs, sf_dir).write.options(**LARGE_ROW_OPTIONS).parquet(
            f"{folder}/rows", compression="zstd"
        )
    log.info(
        "corpus pipeline: %d rows are in %s",
        _read_stage_rows(spark, folder).count(),
        folder,
    )


def _read_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/rows")


def _resolve_token_folder(spark: SparkSession, folder: str) -> str:
    return spark.conf.get(queries.TOKEN_FOLDER_SETTING, None) or f"{folder}/tokens"


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="a new folder, or that of a stopped run on the same, unchanged tables",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session("corpus pipeline")
    folder = run_pipeline(spark, options.data_dir, options.output)
    n_documents, n_tokens = (
        _read_stage_rows(spark, folder).agg(F.count("*"), F.sum("n_tokens")).first()
    )
    print(
        f"{n_documents} documents with {n_tokens or 0} tokens are in {_resolve_token_folder(spark, folder)}"
    )


if __name__ == "__main__":
    main()
